"""Utilities for validating embeddings, packing them into blocks, and joining block pairs."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.rows import deduplicate_by_id
from starcast.operators.ordering import with_running_total
from starcast.operators.skew import salted_join
from starcast.storage import checkpoint

_BLOCK_VALUES = 2 << 20


def validate_vectors(
    embeddings: DataFrame, dimension: int | None = None
) -> tuple[DataFrame, int]:
    """Validate ``(vec_id, embedding)`` rows and return them as ``(id, vector)``, along with the dimension.

    The dimension defaults to the most common valid length, or 0 if there is none. The vector is set to null if the id
    is null, or if the embedding is null, all zeros, the wrong length, or has a null or non-finite component. Rows are
    deduplicated by id, keeping the greatest embedding.
    """
    vector = F.col("vector")
    df = embeddings.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    df = deduplicate_by_id(df.toDF("id", "vector"), "id", "vector")
    # Spark orders NaN above all other numbers, so the infinity check below also rejects NaN.
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    has_no_nulls = F.forall(vector, F.isnotnull)
    is_valid = F.isnotnull("id") & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    if dimension is None:
        length_counts = (
            df.where(is_valid).groupBy(F.size(vector).alias("length")).count()
        )
        most_common = length_counts.orderBy(F.desc("count"), "length").first()
        dimension = most_common.length if most_common else 0
    return (
        df.withColumn(
            "vector", F.when(is_valid & (F.size(vector) == dimension), vector)
        ),
        dimension,
    )


def pack_blocks(
    df: DataFrame, order_by: Sequence[Column | str], block_size: int, dimension: int
) -> tuple[DataFrame, int]:
    """Sort and pack rows into ``(block, members)``, numbered from 0, and return them with the block count.

    A block holds up to ``block_size`` members, capped at 16 MB of vector data. Each member is a struct of its row
    number ``place`` and the input columns.
    """
    block_size = max(min(block_size, _BLOCK_VALUES // max(dimension, 1)), 1)
    numbered, n_rows = with_running_total(df, order_by, F.lit(1), "place")
    members = F.sort_array(F.collect_list(F.struct("place", *df.columns)))
    blocks = numbered.groupBy(
        F.expr(f"(place - 1) div {block_size}").alias("block")
    ).agg(members.alias("members"))
    return checkpoint(blocks), math.ceil(n_rows / block_size)


def join_blocks(
    pairs: DataFrame, left: DataFrame, right: DataFrame, n_blocks: int
) -> DataFrame:
    """Join block number pairs ``(i, j)`` to the members of those blocks, as columns ``left`` and ``right``.

    Salting replicates each block in two stages, so no task handles it more than about ``sqrt(n_blocks)`` times.
    """
    blocks_per_salt = max(math.isqrt(n_blocks), 1)
    pairs_with_left = salted_join(
        pairs, left.toDF("i", "left"), "i", F.floor(F.col("j") / blocks_per_salt)
    )
    return salted_join(
        pairs_with_left,
        right.toDF("j", "right"),
        "j",
        F.floor(F.col("i") / blocks_per_salt),
    )
