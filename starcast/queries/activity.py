"""Queries on the rating distribution, user activity, movie popularity and rating volume over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.analysis import activity
from starcast.analysis.totals import rating_totals
from starcast.functions.times import year_rated
from starcast.operators.interactions import count_by, usable_triples
from starcast.queries import sql
from starcast.sources.tables import read_table


def _build_histogram_sql(values_sql: str, num_bins: int) -> str:
    return f"""
    WITH v AS (SELECT CAST(x AS DOUBLE) AS x FROM ({values_sql}) WHERE x IS NOT NULL),
    width AS (SELECT min(x) AS lowest, if(max(x) > min(x) + 1e-10, (max(x) - min(x)) / {num_bins - 1}, 0.1) AS w FROM v),
    grid AS (SELECT w, w / 2 + floor((lowest - w / 2) / w) * w AS origin FROM width WHERE lowest IS NOT NULL),
    binned AS (SELECT x, greatest(0, ceil((x - origin) / w - 1e-8) - 1) AS bin FROM v, grid)
    SELECT CAST(range AS INTEGER) AS bin, origin + range * w AS lo, origin + range * w + w AS hi,
        (SELECT count(*) FROM binned WHERE binned.bin = range) AS n
    FROM range({num_bins}), grid"""


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each rating value and rank the values by count."""
    return activity.rating_distribution(read_table(spark, data_dir, "ratings"))


RATING_DISTRIBUTION_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY n DESC, rating NULLS LAST) AS INTEGER) AS place
FROM (SELECT nullif(rating, 'NaN') AS rating, count(*) AS n FROM ratings GROUP BY 1)
"""


def ratings_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rating rows per movie."""
    return count_by(read_table(spark, data_dir, "ratings"), "movie_id")


RATINGS_PER_MOVIE_SQL = "SELECT movie_id, count(*) AS n FROM ratings GROUP BY movie_id"


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rating rows per user."""
    return count_by(read_table(spark, data_dir, "ratings"), "user_id")


RATINGS_PER_USER_SQL = "SELECT user_id, count(*) AS n FROM ratings GROUP BY user_id"


def active_user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating of each user with at least 100 ratings."""
    return activity.active_user_mean_ratings(
        rating_totals(read_table(spark, data_dir, "ratings"), "user_id")
    )


ACTIVE_USER_MEANS_SQL = """
SELECT user_id, count(*) AS n, avg(rating) AS mean_rating FROM ratings WHERE isfinite(rating)
GROUP BY user_id HAVING n >= 100
"""


def movie_popularity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin, log-scale histogram of rating counts per movie."""
    return activity.activity_histogram(ratings_per_movie(spark, data_dir))


MOVIE_POPULARITY_HISTOGRAM_SQL = _build_histogram_sql(
    f"SELECT log10(n) AS x FROM ({RATINGS_PER_MOVIE_SQL})", 30
)


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin, log-scale histogram of rating counts per user."""
    return activity.activity_histogram(ratings_per_user(spark, data_dir))


USER_ACTIVITY_HISTOGRAM_SQL = _build_histogram_sql(
    f"SELECT log10(n) AS x FROM ({RATINGS_PER_USER_SQL})", 30
)


def movie_effect_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 10-bin histogram of movie effects (movie mean minus global mean)."""
    usable_ratings = usable_triples(read_table(spark, data_dir, "ratings"))
    return activity.movie_effect_histogram(rating_totals(usable_ratings, "movie_id"))


MOVIE_EFFECT_HISTOGRAM_SQL = _build_histogram_sql(
    f"""SELECT avg(rating) - (SELECT avg(rating) FROM {sql.usable('ratings')}) AS x
    FROM {sql.usable('ratings')} GROUP BY movie_id""",
    10,
)


def active_user_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of the mean ratings of users with at least 100 ratings."""
    return activity.active_user_mean_histogram(
        rating_totals(read_table(spark, data_dir, "ratings"), "user_id")
    )


ACTIVE_USER_MEAN_HISTOGRAM_SQL = _build_histogram_sql(
    f"SELECT mean_rating AS x FROM ({ACTIVE_USER_MEANS_SQL})", 30
)


def rating_year_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of rating volume by year rated."""
    return activity.rating_year_histogram(
        rating_totals(read_table(spark, data_dir, "ratings"), year_rated())
    )


RATING_YEAR_HISTOGRAM_SQL = _build_histogram_sql(
    f"SELECT {sql.YEAR_RATED} AS x FROM ratings", 30
)


def approx_audience_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct user and movie counts, per year and overall."""
    return activity.estimate_yearly_distinct_counts(
        read_table(spark, data_dir, "ratings")
    )


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the rating counts per user and per movie."""
    return activity.activity_quantiles(read_table(spark, data_dir, "ratings"))
