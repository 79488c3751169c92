"""Data quality audit of an archive's raw lines before ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.functions.literals import bigint_lit
from starcast.functions.ratings import is_on_scale
from starcast.operators.interactions import count_by
from starcast.operators.lookup import Lookup
from starcast.sources.archive import parse_movie_lines, parse_rating_lines
from starcast.storage import checkpoint


def audit_rating_lines(rating_lines: DataFrame, movie_lines: DataFrame) -> DataFrame:
    """Count rating lines by the first check they fail, as ``(finding, n, first_line_no)``.

    In order of evaluation, the findings are ``blank``, ``field_count``, ``bad_number``, ``off_scale``,
    ``unlisted_movie``, ``ambiguous_movie``, ``repeated_pair`` (duplicates the user and movie of an earlier
    valid line) and ``ok``.
    """
    lines = _validate_lines(rating_lines, movie_lines)
    is_ok = F.col("finding") == "ok"
    pair_counts = lines.groupBy(
        "finding", F.when(is_ok, F.col("user_id")), F.when(is_ok, F.col("movie_id"))
    ).agg(
        F.count("*").alias("n"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    )
    findings = checkpoint(
        pair_counts.groupBy("finding").agg(
            F.sum(F.when(is_ok, 1).otherwise(F.col("n"))).alias("n"),
            F.min("first_line_no").alias("first_line_no"),
            F.sum(F.col("n") - 1).alias("n_repeats"),
            F.min(F.when(F.col("n") > 1, F.col("last_line_no"))).alias("known_repeat"),
        )
    )
    result = findings.select("finding", "n", "first_line_no")
    duplicate_stats = findings.where(is_ok & (F.col("n_repeats") > 0)).first()
    if duplicate_stats is None:
        return result
    # Any known duplicate is an upper bound on the first duplicate's line number, so only rescan up to that line.
    candidates = lines.where(is_ok & (F.col("line_no") <= duplicate_stats.known_repeat))
    occurrence = F.row_number().over(
        Window.partitionBy("user_id", "movie_id").orderBy("line_no")
    )
    first_duplicates = candidates.withColumn("occurrence", occurrence).where(
        F.col("occurrence") == 2
    )
    return result.union(
        first_duplicates.agg(
            F.lit("repeated_pair"),
            bigint_lit(duplicate_stats.n_repeats),
            F.min("line_no"),
        )
    )


def _validate_lines(rating_lines: DataFrame, movie_lines: DataFrame) -> DataFrame:
    """Parse rating lines and assign each a ``finding`` from the row-level checks, without checking for duplicates."""
    listing_counts = count_by(
        parse_movie_lines(movie_lines), "movie_id"
    ).withColumnRenamed("n", "n_listings")
    lines = Lookup.of(listing_counts, "movie_id").join_to(
        parse_rating_lines(rating_lines)
    )
    has_null_field = (
        F.isnull("user_id")
        | F.isnull("movie_id")
        | F.isnull("rating")
        | F.isnull("rated_at")
    )
    finding = (
        F.when(F.trim("bad_line") == "", "blank")
        .when(F.isnotnull("bad_line"), "field_count")
        .when(has_null_field, "bad_number")
        .when(~is_on_scale(), "off_scale")
        .when(F.isnull("n_listings"), "unlisted_movie")
        .when(F.col("n_listings") > 1, "ambiguous_movie")
        .otherwise("ok")
    )
    return lines.select("line_no", "user_id", "movie_id", finding.alias("finding"))
