"""Queries that parse, enrich, filter and reshape ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.analysis import catalogue
from starcast.functions.ratings import is_usable
from starcast.functions.times import year_rated
from starcast.operators import interactions
from starcast.operators.frames import split_by_condition, union_with_label
from starcast.plans.exploration import write_analysis_tables
from starcast.queries import sql
from starcast.sources.archive import parse_rating_lines
from starcast.sources.tables import read_table, read_tables
from starcast.storage import Folder


def typed_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw rating lines into typed columns, keeping the line number. Malformed numbers become null."""
    return parse_rating_lines(read_table(spark, data_dir, "rating_lines"))


TYPED_RATING_LINES_SQL = f"SELECT * FROM {sql.PARSED_RATING_LINES}"


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join title and genres onto each rating; both are null for movies missing from the catalogue."""
    return interactions.enrich_with_movies(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


ENRICH_RATINGS_SQL = f"SELECT * FROM {sql.enriched()}"


def ratings_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each rating into one row per genre of its movie."""
    return catalogue.explode_by_genre(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


RATINGS_BY_GENRE_SQL = f"SELECT user_id, movie_id, rating, rated_at, {sql.EXPLODED_GENRE} AS genre FROM {sql.enriched()}"


def ratings_with_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the movie's release year to each rating."""
    return catalogue.with_release_year(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


RATINGS_WITH_RELEASE_YEAR_SQL = f"""
SELECT user_id, movie_id, rating, rated_at, {sql.YEAR_RELEASED} AS year_released FROM {sql.enriched()}
"""


def ratings_with_year_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a ``year_rated`` column derived from the rating timestamp."""
    return read_table(spark, data_dir, "ratings").select("*", year_rated())


RATINGS_WITH_YEAR_RATED_SQL = f"SELECT *, {sql.YEAR_RATED} AS year_rated FROM ratings"


def derive_analysis_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the genre, release year and year rated tables, and return ``by_genre`` with both year columns."""
    store = Folder.given_or_fresh(spark, output, "analysis-tables")
    return write_analysis_tables(
        *read_tables(spark, data_dir, "ratings", "movies"), store
    )["by_genre"]


DERIVE_ANALYSIS_TABLES_SQL = f"""
SELECT user_id, movie_id, rating, rated_at, {sql.EXPLODED_GENRE} AS genre,
    {sql.YEAR_RELEASED} AS year_released, {sql.YEAR_RATED} AS year_rated
FROM {sql.enriched()}
"""


def partition_by_usability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each rating ``usable`` or ``set_aside`` in the ``part`` column, based on whether models can use it."""
    usable_ratings, unusable_ratings = split_by_condition(
        read_table(spark, data_dir, "ratings"), is_usable()
    )
    return union_with_label(
        "part", {"usable": usable_ratings, "set_aside": unusable_ratings}
    )


PARTITION_BY_USABILITY_SQL = (
    f"SELECT if({sql.IS_USABLE}, 'usable', 'set_aside') AS part, * FROM ratings"
)


def active_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter ratings to users with at least 100 rows."""
    ratings = read_table(spark, data_dir, "ratings")
    return interactions.filter_by_group_size(
        ratings, "user_id", interactions.ACTIVE_USER_RATINGS
    )


ACTIVE_USER_RATINGS_SQL = (
    "SELECT * FROM ratings QUALIFY count(*) OVER (PARTITION BY user_id) >= 100"
)


def interaction_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usable ratings as sparse matrix triples, with 32-bit indexes for tools without 64-bit ID support."""
    return interactions.index_triples(read_table(spark, data_dir, "ratings"))


INTERACTION_TRIPLES_SQL = f"""
SELECT user_id, movie_id, rating, CAST(dense_rank() OVER (ORDER BY user_id) - 1 AS INTEGER) AS user_index,
    CAST(dense_rank() OVER (ORDER BY movie_id) - 1 AS INTEGER) AS movie_index
FROM {sql.usable('ratings')}
"""


def dense_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-core (k=10) of the user-movie graph by iteratively removing nodes with fewer than 10 neighbours."""
    return interactions.compute_k_core(read_table(spark, data_dir, "ratings"))
