"""Data profiling and data quality queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.analysis import profile
from starcast.analysis.audit import audit_rating_lines
from starcast.operators.frames import union_with_label
from starcast.operators.lookup import Lookup
from starcast.queries import sql
from starcast.sources.tables import RATING_SETS, read_table, read_tables

_MISSING_CELL_COUNT_EXPR = """CAST(6 * count(*) - count(user_id) - count(movie_id) - count(nullif(rating, 'NaN'))
    - count(rated_at) - count(title) - count(genres) AS BIGINT)"""


def _load_rating_sets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in RATING_SETS}


def audit_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count and first line number for each audit finding in the archive."""
    return audit_rating_lines(
        *read_tables(spark, data_dir, "rating_lines", "movie_lines")
    )


AUDIT_ARCHIVE_SQL = f"""
WITH listings AS (SELECT movie_id, count(*) AS n_listings FROM {sql.PARSED_MOVIE_LINES} GROUP BY movie_id),
faults AS (
    SELECT line_no, user_id, movie_id, CASE
        WHEN trim(bad_line, ' ') = '' THEN 'blank'
        WHEN bad_line IS NOT NULL THEN 'field_count'
        WHEN user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR rated_at IS NULL THEN 'bad_number'
        WHEN NOT {sql.IS_ON_SCALE} THEN 'off_scale'
        WHEN n_listings IS NULL THEN 'unlisted_movie'
        WHEN n_listings > 1 THEN 'ambiguous_movie' END AS fault
    FROM {sql.PARSED_RATING_LINES} LEFT JOIN listings USING (movie_id)),
numbered AS (SELECT *, row_number() OVER (PARTITION BY fault, user_id, movie_id ORDER BY line_no) AS nth FROM faults)
SELECT coalesce(fault, if(nth > 1, 'repeated_pair', 'ok')) AS finding, count(*) AS n, min(line_no) AS first_line_no
FROM numbered GROUP BY finding
"""


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first six ratings with their titles, in a deterministic order."""
    return profile.preview_ratings(*read_tables(spark, data_dir, "ratings", "movies"))


HEAD_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY user_id, movie_id, rated_at, rating) AS INTEGER) AS place, *
FROM {sql.enriched()} QUALIFY place <= 6
"""


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and the row, missing and distinct counts for each column of the enriched ratings."""
    return profile.profile_enriched_ratings(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {ordinal} AS ordinal, '{data_type}' AS data_type, count(*) AS n_rows,
        count(*) - count({value_expr}) AS n_missing, count(DISTINCT [{value_expr}]) AS n_distinct FROM {sql.enriched()}"""
    for ordinal, name, data_type, value_expr in (
        (1, "user_id", "bigint", "user_id"),
        (2, "movie_id", "bigint", "movie_id"),
        (3, "rating", "double", "nullif(rating, 'NaN')"),
        (4, "rated_at", "bigint", "rated_at"),
        (5, "title", "string", "title"),
        (6, "genres", "string", "genres"),
    )
)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct user and movie counts for each rating set, counting null as one value."""
    user_count, movie_count = (
        profile.count_distinct_with_null(key) for key in ("user_id", "movie_id")
    )
    counts_by_set = {
        name: ratings.agg(user_count.alias("n_users"), movie_count.alias("n_movies"))
        for name, ratings in _load_rating_sets(spark, data_dir).items()
    }
    return union_with_label("set_name", counts_by_set)


DISTINCT_COUNTS_SQL = sql.union_over_tables(
    """SELECT '<set>' AS set_name, count(DISTINCT [user_id]) AS n_users, count(DISTINCT [movie_id]) AS n_movies
    FROM <set>""",
    *RATING_SETS,
)


def missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and NaN cells in each rating set after joining title and genres."""
    movie_lookup = Lookup.of_stored(read_table(spark, data_dir, "movies"), "movie_id")
    enriched_sets = {
        name: movie_lookup.join_to(ratings)
        for name, ratings in _load_rating_sets(spark, data_dir).items()
    }
    return union_with_label(
        "set_name",
        {name: profile.count_missing_cells(df) for name, df in enriched_sets.items()},
    )


MISSING_CELLS_SQL = sql.union_over_tables(
    f"SELECT '<set>' AS set_name, {_MISSING_CELL_COUNT_EXPR} AS n_missing FROM {sql.enriched('<set>')}",
    *RATING_SETS,
)


def count_zero_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings equal to zero, which is not a valid value on the rating scale."""
    # An equality predicate would be pushed down to Parquet, which distinguishes -0.0 from 0.0.
    zero_ratings = read_table(spark, data_dir, "ratings").where(
        F.col("rating").between(-0.0, 0.0)
    )
    return zero_ratings.agg(F.count("*").alias("n"))


COUNT_ZERO_RATINGS_SQL = "SELECT count(*) AS n FROM ratings WHERE rating = 0"


def check_study_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the three rating sets for modelling, returning a pass flag and the supporting counts for each."""
    return profile.validate_rating_sets(
        _load_rating_sets(spark, data_dir),
        "ratings",
        read_table(spark, data_dir, "movies"),
    )


_SET_CHECKS_TEMPLATE = f"""
SELECT '<set>' AS set_name, count(*) AS n_rows, count(DISTINCT [user_id]) AS n_users,
    count(DISTINCT [movie_id]) AS n_movies, {_MISSING_CELL_COUNT_EXPR} AS n_missing,
    count(*) FILTER (rating = 0) AS n_zero,
    count(*) FILTER (NOT isnan(rating) AND NOT {sql.IS_ON_SCALE}) AS n_off_scale,
    count(*) FILTER (NOT known) AS n_unseen, avg({sql.FINITE_RATING}) AS mean_rating
FROM (SELECT *, {sql.is_known()} AS known FROM {sql.enriched('<set>')})
"""

CHECK_STUDY_SETS_SQL = f"""
SELECT *, n_missing + n_off_scale + n_unseen = 0 AS passed FROM ({sql.union_over_tables(_SET_CHECKS_TEMPLATE, *RATING_SETS)})
"""
