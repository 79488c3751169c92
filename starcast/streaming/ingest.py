"""Streaming ingestion of incoming ratings into stored tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from starcast.functions.literals import bigint_lit
from starcast.functions.ratings import is_usable
from starcast.session import run_concurrently
from starcast.sources.archive import bad_lines, filter_well_formed_lines, stream_ratings
from starcast.sources.tables import RATING_COLUMNS, RATING_SCHEMA
from starcast.storage import Folder
from starcast.streaming.runner import run_available_now
from starcast.streaming.upserts import UpsertTable


def ingest_arriving_files(
    incoming_path: str, output: Folder, files_per_batch: int = 1000
) -> DataFrame:
    """Append new rating files to ``ratings``, routing malformed lines to ``bad_lines``, and return all of ``ratings``.

    Spark's file sink commits each batch atomically, so every line is written exactly once across restarts.
    """
    parsed_lines = stream_ratings(output.spark, incoming_path, files_per_batch)

    def append_to_table(name: str, df: DataFrame) -> None:
        run_available_now(
            df.writeStream.format("parquet").option("path", (output / name).path),
            output / "progress" / name,
        )

    streams = {
        "ratings": filter_well_formed_lines(parsed_lines),
        "bad_lines": bad_lines(parsed_lines),
    }
    run_concurrently(
        output.spark,
        *(partial(append_to_table, name, df) for name, df in streams.items()),
    )
    return output.read("ratings", RATING_SCHEMA)


def current_ratings_table(output: Folder) -> UpsertTable:
    """Return the upsert table that holds the latest rating for each user and movie.

    The row with the latest ``rated_at`` is kept. Ties are broken by the higher ``event_id`` (null for rows from the
    initial load), then by the higher rating. This is a total order, so the result is independent of arrival order.
    """
    schema = f"{RATING_SCHEMA}, event_id bigint"
    return UpsertTable(
        output / "current_ratings",
        schema,
        ["user_id", "movie_id"],
        ["rated_at", "event_id", "rating"],
    )


def merge_feed(ratings: DataFrame, events: DataFrame, output: Folder) -> DataFrame:
    """Upsert an event stream into :func:`current_ratings_table` and return it; only the first run reads ``ratings``.

    A redelivered event is identical to the original, so the upsert is idempotent and the stream needs no state.
    """
    table = current_ratings_table(output)
    table.create(
        ratings.where(is_usable()).select(
            *RATING_COLUMNS, bigint_lit(None).alias("event_id")
        )
    )
    usable_events = events.where(is_usable()).select(*RATING_COLUMNS, "event_id")
    run_available_now(
        usable_events.writeStream.foreachBatch(table.upsert), output / "progress"
    )
    return table.read()
