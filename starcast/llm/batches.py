"""Apply NumPy functions to a DataFrame in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.session import get_conf_bytes

BATCH_BYTES = 3 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_REDUCE_TASKS = 8


def batch_column(
    df: DataFrame,
    func: Callable[..., pa.Array],
    return_type: str,
    *input_cols: Column | str,
) -> Column:
    """Return a column of ``return_type`` for ``df`` that applies ``func`` to ``input_cols`` as an Arrow UDF."""
    _limit_arrow_batch_size(df.sparkSession)
    return F.arrow_udf(lambda *arrays: func(*arrays), return_type)(*input_cols)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch and return the results as a DataFrame."""
    return flat_map_batches(df, lambda batch: [func(batch)], schema)


def flat_map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each Arrow batch and flatten the resulting batches into a DataFrame."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(
        lambda batches: (result for batch in batches for result in func(batch)), schema
    )


def sum_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], shape: tuple
) -> np.ndarray:
    """Sum the arrays that ``func`` returns for each batch, first per partition and then in a few reduce tasks."""

    def sum_arrays(arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = sum(arrays)
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"total": [total.astype(np.float64).tobytes()]})

    def deserialize(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            np.frombuffer(value.as_buffer()).reshape(shape)
            for batch in batches
            for value in batch["total"]
        )

    _limit_arrow_batch_size(df.sparkSession)
    partial_df = df.mapInArrow(
        lambda batches: sum_arrays(map(func, batches)), "total binary"
    )
    reduced_df = partial_df.repartition(_REDUCE_TASKS).mapInArrow(
        lambda batches: sum_arrays(deserialize(batches)), "total binary"
    )
    return sum(deserialize(reduced_df.toArrow().to_batches()), np.zeros(shape))


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size, since text processing needs about 30 times the input size in memory."""
    if not 0 < get_conf_bytes(spark, _BATCH_BYTES_CONFIG_KEY) <= BATCH_BYTES:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
