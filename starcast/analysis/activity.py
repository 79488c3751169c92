"""Rating activity statistics: rating distribution, user and movie activity, and volume over time.

Arguments named ``*_totals`` are the output of :func:`~starcast.analysis.totals.rating_totals` by user, movie or year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.times import year_rated
from starcast.operators.frames import union_with_label
from starcast.operators.histogram import histogram
from starcast.operators.interactions import ACTIVE_USER_RATINGS, count_by
from starcast.operators.ordering import with_row_number
from starcast.operators.quantiles import approximate_quantiles
from starcast.storage import checkpoint

ACTIVITY_PERCENTILES = (25, 50, 75, 90, 95, 99)

# Each HyperLogLog sketch has 2**15 registers, which gives a standard error of about 0.6%.
_SKETCH_BITS = 15


def rating_value() -> Column:
    """Return ``rating`` with NaN converted to null, so that all missing ratings form one group."""
    return F.when(~F.isnan("rating"), F.col("rating"))


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Return ``(rating, n, place)`` for each distinct rating value, ranked by descending frequency."""
    counts = count_by(ratings.select(rating_value().alias("rating")), "rating")
    return with_row_number(counts, [F.desc("n"), F.asc_nulls_last("rating")])


def active_user_mean_ratings(
    user_totals: DataFrame, min_ratings: int = ACTIVE_USER_RATINGS
) -> DataFrame:
    """Return the count and unweighted mean of finite ratings for each user with at least ``min_ratings`` of them."""
    active_users = user_totals.where(F.col("n_rated") >= min_ratings)
    return active_users.select(
        "user_id",
        F.col("n_rated").alias("n"),
        F.try_divide("total", "n_rated").alias("mean_rating"),
    )


def activity_histogram(counts: DataFrame, bins: int = 30) -> DataFrame:
    """Compute a histogram of the row count ``n`` per user or movie, binned on a log10 scale."""
    return histogram(counts, F.log10("n"), bins)


def active_user_mean_histogram(
    user_totals: DataFrame, min_ratings: int = ACTIVE_USER_RATINGS, bins: int = 30
) -> DataFrame:
    """Compute a histogram of :func:`active_user_mean_ratings`."""
    mean = F.col("mean_rating")
    return histogram(
        active_user_mean_ratings(user_totals, min_ratings), mean, bins, summed=mean
    )


def movie_effect_histogram(movie_totals: DataFrame, bins: int = 10) -> DataFrame:
    """Compute a histogram of each movie's mean rating minus the global mean rating."""
    movies = checkpoint(movie_totals.select("n_rated", "total"))
    global_mean = movies.agg(F.try_divide(F.sum("total"), F.sum("n_rated"))).scalar()
    movie_mean = F.try_divide("total", "n_rated")
    return histogram(movies, movie_mean - global_mean, bins, summed=movie_mean)


def rating_year_histogram(year_totals: DataFrame, bins: int = 30) -> DataFrame:
    """Compute a histogram of rating volume by rating year."""
    return histogram(year_totals, F.col("year_rated"), bins, weight="n")


def activity_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = ACTIVITY_PERCENTILES
) -> DataFrame:
    """Return approximate quantiles of the row count per user and per movie, as ``(side, pct, n_ids, n_ratings)``."""

    def compute_quantiles(key: str) -> DataFrame:
        counts = count_by(ratings.where(F.isnotnull(key)), key)
        return approximate_quantiles(counts, F.col("n"), percentiles).toDF(
            "pct", "n_ids", "n_ratings"
        )

    return union_with_label(
        "side",
        {"user": compute_quantiles("user_id"), "movie": compute_quantiles("movie_id")},
    )


def estimate_yearly_distinct_counts(ratings: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct user and movie counts, per year and overall (``is_total``).

    Ratings are scanned once and no ids are shuffled: the total comes from merging the yearly HyperLogLog sketches.
    """
    yearly_sketches = checkpoint(
        ratings.groupBy(year_rated()).agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("user_id", _SKETCH_BITS).alias("users"),
            F.hll_sketch_agg("movie_id", _SKETCH_BITS).alias("movies"),
        )
    )
    total = yearly_sketches.agg(
        F.lit(None).cast("int").alias("year_rated"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
        F.hll_union_agg("users").alias("users"),
        F.hll_union_agg("movies").alias("movies"),
    )
    sketches = yearly_sketches.withColumn("is_total", F.lit(False)).unionByName(
        total.withColumn("is_total", F.lit(True))
    )
    return sketches.select(
        "is_total",
        "year_rated",
        "n",
        F.hll_sketch_estimate("users").alias("n_users"),
        F.hll_sketch_estimate("movies").alias("n_movies"),
    )
