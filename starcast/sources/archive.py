"""Readers and parsers for an archive's headerless, ``::``-delimited rating and movie files.

Lines are split as plain text rather than with the CSV reader, because quotes have no special meaning in these files
and every line must be preserved, including blank ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.text import parse_decimal, parse_integer
from starcast.sources.tables import RATING_COLUMNS

SEPARATOR = "::"

_TEXT_SCHEMA = "raw_line string"


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read rating files; see :func:`parse_rating_lines`."""
    return parse_rating_lines(spark.read.schema(_TEXT_SCHEMA).text(path))


def stream_ratings(
    spark: SparkSession, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream rating files as they arrive in a directory; see :func:`parse_rating_lines`."""
    reader = spark.readStream.schema(_TEXT_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return parse_rating_lines(reader.text(path))


def read_movies(spark: SparkSession, path: str) -> DataFrame:
    """Read movie files; see :func:`parse_movie_lines`."""
    return parse_movie_lines(spark.read.schema(_TEXT_SCHEMA).text(path))


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` into ``user_id``, ``movie_id``, ``rating``, ``rated_at`` and ``bad_line``.

    Non-numeric fields become null. A line without exactly four fields is kept verbatim in ``bad_line``,
    with the other four columns null.
    """
    # Counting separators is much cheaper than splitting, and lets a filter on ``bad_line`` skip the split entirely.
    separator_bytes = F.octet_length("raw_line") - F.octet_length(
        F.replace("raw_line", F.lit(SEPARATOR))
    )
    is_well_formed = separator_bytes == len(SEPARATOR) * (len(RATING_COLUMNS) - 1)
    parsers = (parse_integer, parse_integer, parse_decimal, parse_integer)
    parsed_cols = {
        name: F.when(is_well_formed, parse(F.get("_fields", index)))
        for index, (name, parse) in enumerate(zip(RATING_COLUMNS, parsers))
    }
    return (
        lines.withColumn("_fields", F.split("raw_line", SEPARATOR))
        .withColumns(
            {**parsed_cols, "bad_line": F.when(~is_well_formed, F.col("raw_line"))}
        )
        .drop("raw_line", "_fields")
    )


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` into ``movie_id``, ``title`` and ``genres``.

    Splits on the first two separators only. Missing fields become empty strings and a non-numeric id becomes null.
    """
    parsed_cols = {
        "movie_id": parse_integer(F.get("_fields", 0)),
        "title": F.coalesce(F.get("_fields", 1), F.lit("")),
        "genres": F.coalesce(F.get("_fields", 2), F.lit("")),
    }
    return (
        lines.withColumn("_fields", F.split("raw_line", SEPARATOR, 3))
        .withColumns(parsed_cols)
        .drop("raw_line", "_fields")
    )


def filter_well_formed_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the parsed rating lines that had exactly four fields."""
    return parsed_lines.where(F.col("bad_line").isNull()).drop("bad_line")


def bad_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the raw text of the rating lines that did not have exactly four fields."""
    return parsed_lines.where(F.col("bad_line").isNotNull()).select("bad_line")
