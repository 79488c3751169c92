"""Helpers for running streaming queries over all available input, resuming from a checkpoint after a stop or failure."""

from __future__ import annotations

import threading
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from starcast.operators.frames import create_small_df
from starcast.storage import Folder, cached

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_STATE_STORE_DEFAULTS = {
    f"{_STATE_STORE_CONF_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}
_start_lock = threading.Lock()


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate on ``event_id``. Redeliveries can be arbitrarily late, so there is no watermark and state never expires."""

    def deduplicate_batches(batches):
        return (
            batch.take(np.unique(batch["event_id"], return_index=True)[1])
            for batch in batches
        )

    # Streaming dropDuplicates shuffles every duplicate to the same task, so deduplicate map-side first to limit skew.
    pre_deduplicated = (
        events.mapInArrow(deduplicate_batches, events.schema)
        if events.isStreaming
        else events
    )
    return pre_deduplicated.dropDuplicates(["event_id"])


def run_available_now(writer: DataStreamWriter, checkpoint: Folder) -> None:
    """Process all available input that is not yet committed to ``checkpoint``.

    State grows with the number of events, so it is kept in RocksDB rather than on the heap, unless the session
    configures its own state store provider.
    """
    conf = checkpoint.spark.conf
    with _start_lock:
        unset_keys = [
            key for key in _STATE_STORE_DEFAULTS if conf.get(key, None) is None
        ]
        for key in unset_keys:
            conf.set(key, _STATE_STORE_DEFAULTS[key])
        try:
            query = (
                writer.option("checkpointLocation", checkpoint.path)
                .trigger(availableNow=True)
                .start()
            )
        finally:
            for key in unset_keys:
                conf.unset(key)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream: DataFrame,
    output: Folder,
    process_batch: Callable[[DataFrame, int], object],
    mode: str = "append",
) -> None:
    """Run :func:`run_available_now` with ``process_batch(batch_df, batch_id)``, which must be idempotent."""

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # State is only updated for rows that are read, so consume the whole batch even if ``process_batch`` doesn't.
            batch_df.count()
            process_batch(batch_df, batch_id)

    run_available_now(
        stream.writeStream.outputMode(mode).foreachBatch(process_cached_batch),
        output / "progress",
    )


def materialize_aggregate(
    aggregate_df: DataFrame, output: Folder, table_name: str
) -> DataFrame:
    """Overwrite ``table_name`` with a low-cardinality streaming aggregate after each micro-batch and return the table."""
    if not (output / table_name).exists():
        output.write(table_name, create_small_df(output.spark, [], aggregate_df.schema))

    def overwrite_table(batch_df: DataFrame, _: int) -> None:
        output.write(table_name, batch_df)

    run_available_now(
        aggregate_df.writeStream.outputMode("complete").foreachBatch(overwrite_table),
        output / "progress",
    )
    return output.read(table_name, aggregate_df.schema)
