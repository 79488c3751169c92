"""Queries on titles, genres and release years, plus the exploratory analysis report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.analysis import catalogue, variance
from starcast.functions.ratings import has_finite_rating
from starcast.plans.exploration import write_exploration_report
from starcast.queries import sql
from starcast.sources.tables import read_tables
from starcast.storage import Folder

_FINITE_RATINGS_SQL = f"(SELECT * FROM {sql.enriched()} WHERE isfinite(rating))"


def _load_movie_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.movie_totals(*read_tables(spark, data_dir, "ratings", "movies"))


def top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 titles by rating count, including ties."""
    return catalogue.top_titles(_load_movie_totals(spark, data_dir)).drop("mean_rating")


TOP_TITLES_SQL = f"""
SELECT title, count(*) AS n, CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS place
FROM {sql.enriched()} GROUP BY title QUALIFY place <= 10
"""


def titles_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all titles sorted by descending rating count, breaking ties by title."""
    return catalogue.rank_titles(_load_movie_totals(spark, data_dir)).orderBy("place")


TITLES_BY_COUNT_SQL = f"""
SELECT title, count(*) AS n, CAST(row_number() OVER (ORDER BY count(*) DESC, title NULLS LAST) AS INTEGER) AS place
FROM {sql.enriched()} GROUP BY title ORDER BY place
"""


def top_titles_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 titles by rating count in each genre, including ties."""
    return catalogue.top_titles_per_genre(_load_movie_totals(spark, data_dir)).drop(
        "mean_rating"
    )


TOP_TITLES_PER_GENRE_SQL = f"""
SELECT genre, title, count(*) AS n, CAST(rank() OVER (PARTITION BY genre ORDER BY count(*) DESC) AS INTEGER) AS place
FROM (SELECT title, {sql.EXPLODED_GENRE} AS genre FROM {sql.enriched()} WHERE title IS NOT NULL AND genres IS NOT NULL)
GROUP BY genre, title QUALIFY place <= 10
"""


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings of each individual genre and rank the genres by count."""
    return catalogue.rank_genres(_load_movie_totals(spark, data_dir))


GENRE_COUNTS_SQL = f"""
SELECT genre, count(*) AS n, CAST(row_number() OVER (ORDER BY count(*) DESC, genre NULLS LAST) AS INTEGER) AS place
FROM (SELECT {sql.EXPLODED_GENRE} AS genre FROM {sql.enriched()}) GROUP BY genre
"""


def genre_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count, distinct user count and mean rating by genre and year rated."""
    return catalogue.genre_year_summary(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


GENRE_YEAR_SUMMARY_SQL = f"""
SELECT genre, year_rated, count(*) AS n, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
    count(*) / sum(count(*)) OVER (PARTITION BY year_rated) AS share
FROM (SELECT *, {sql.EXPLODED_GENRE} AS genre, {sql.YEAR_RATED} AS year_rated FROM {_FINITE_RATINGS_SQL}) GROUP BY genre, year_rated
"""


def mean_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean of finite ratings by release year."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return catalogue.aggregate_by_release_year(
        catalogue.movie_totals(ratings.where(has_finite_rating()), movies)
    )


MEAN_BY_RELEASE_YEAR_SQL = f"""
SELECT {sql.YEAR_RELEASED} AS year_released, count(*) AS n, avg(rating) AS mean_rating FROM {_FINITE_RATINGS_SQL} GROUP BY 1
"""


def release_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating by release year, smoothed with local quadratic regression."""
    return catalogue.release_year_trend(_load_movie_totals(spark, data_dir))


def genre_release_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed mean rating by release year for each genre with at least 10 release years."""
    return catalogue.genre_release_year_trends(_load_movie_totals(spark, data_dir))


def movie_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalogue movie with its release year, genre list, rating and user counts, and mean rating."""
    return catalogue.movie_profiles(*read_tables(spark, data_dir, "ratings", "movies"))


MOVIE_PROFILES_SQL = f"""
SELECT movie_id, title, {sql.YEAR_RELEASED} AS year_released, string_split(genres, '|') AS genre_list,
    count(rating) AS n, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
FROM movies LEFT JOIN (SELECT * FROM ratings WHERE isfinite(rating)) USING (movie_id)
GROUP BY movie_id, title, genres
"""


def variance_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of rating variance explained by each of movie, user, genres, release year and year rated."""
    return variance.variance_by_attribute(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


_EXPLAINED_VARIANCE_TEMPLATE = """
SELECT '<set>' AS attribute, count(DISTINCT [<set>]) AS n_groups,
    CASE WHEN min(rating) < max(rating) THEN sum(pow(group_mean - mu, 2)) / sum(pow(rating - mu, 2)) END AS explained
FROM (SELECT *, avg(rating) OVER (PARTITION BY <set>) AS group_mean, avg(rating) OVER () AS mu FROM described)
"""

VARIANCE_BY_ATTRIBUTE_SQL = f"""
WITH described AS (
    SELECT *, {sql.YEAR_RELEASED} AS year_released, {sql.YEAR_RATED} AS year_rated FROM {sql.usable(sql.enriched())})
{sql.union_over_tables(_EXPLAINED_VARIANCE_TEMPLATE, 'movie_id', 'user_id', 'genres', 'year_released', 'year_rated')}
"""


def exploration_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the exploratory analysis report and return its ``sections`` table."""
    store = Folder.given_or_fresh(spark, output, "exploration")
    return write_exploration_report(
        *read_tables(spark, data_dir, "ratings", "movies"), store
    )["sections"]


EXPLORATION_REPORT_SQL = f"""
WITH described AS {sql.enriched()},
memberships AS (
    SELECT 'rating' AS section, nullif(rating, 'NaN') AS group_number, NULL AS group_text, rating FROM described
    UNION ALL SELECT 'year_released', {sql.YEAR_RELEASED}, NULL, rating FROM described
    UNION ALL SELECT 'year_rated', {sql.YEAR_RATED}, NULL, rating FROM described
    UNION ALL SELECT 'top_title', NULL, title, rating FROM described
    UNION ALL SELECT 'genre', NULL, {sql.EXPLODED_GENRE}, rating FROM described)
SELECT section, group_number, group_text, count(*) AS n, avg({sql.FINITE_RATING}) AS mean_rating
FROM memberships GROUP BY section, group_number, group_text
QUALIFY section <> 'top_title' OR rank() OVER (PARTITION BY section ORDER BY count(*) DESC) <= 10
"""
