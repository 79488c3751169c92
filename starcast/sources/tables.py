"""Schemas and readers for the rating service's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATING_SETS = ("ratings", "test_ratings", "validation_ratings")
RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")

RATING_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at bigint"
MOVIE_SCHEMA = "movie_id bigint, title string, genres string"
FEED_SCHEMA = f"event_id bigint, {RATING_SCHEMA}, received_at bigint"
REQUEST_SCHEMA = "request_id bigint, user_id bigint, movie_id bigint"
LINE_SCHEMA = "line_no bigint, raw_line string"

SCHEMAS = {
    "ratings": RATING_SCHEMA,
    "test_ratings": RATING_SCHEMA,
    "validation_ratings": RATING_SCHEMA,
    "later_ratings": RATING_SCHEMA,
    "movies": MOVIE_SCHEMA,
    "rating_feed": FEED_SCHEMA,
    "score_requests": REQUEST_SCHEMA,
    "rating_lines": LINE_SCHEMA,
    "movie_lines": LINE_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from one directory and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream that picks up new files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # A literal path would have to be a directory; a glob pattern can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
