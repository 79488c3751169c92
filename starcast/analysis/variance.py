"""Rating variance explained by each attribute, used to decide which effects are worth modelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.ratings import is_usable
from starcast.functions.text import release_year
from starcast.functions.times import year_rated
from starcast.operators.frames import union_with_label
from starcast.session import run_concurrently
from starcast.storage import checkpoint


def variance_by_attribute(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``(attribute, n_groups, explained)`` for movie, user, genres, release year and rating year.

    ``explained`` is the ratio of between-group variance to total variance, or null if the ratings do not vary.
    """
    valid_ratings = ratings.where(is_usable()).withColumns(
        {"n": F.lit(1), "total": F.col("rating")}
    )
    movie_years = _merge_totals(valid_ratings, "movie_id", year_rated())
    total_sum_squares = F.when(
        F.min("rating") < F.max("rating"), F.var_pop("rating") * F.count("*")
    )
    moments = valid_ratings.agg(
        F.avg("rating").alias("mean"), total_sum_squares.alias("squares")
    )
    movie_year_totals, global_stats = run_concurrently(
        ratings.sparkSession, lambda: checkpoint(movie_years), moments.first
    )
    by_movie = _merge_totals(movie_year_totals, "movie_id").join(
        movies, "movie_id", "left"
    )
    totals_by_attribute = {
        "movie_id": _merge_totals(movie_year_totals, "movie_id"),
        "user_id": _merge_totals(valid_ratings, "user_id"),
        "genres": _merge_totals(by_movie, "genres"),
        "year_released": _merge_totals(by_movie, release_year()),
        "year_rated": _merge_totals(movie_year_totals, "year_rated"),
    }
    between_sum_squares = F.sum(
        F.col("n") * (F.col("total") / F.col("n") - global_stats.mean) ** 2
    )
    explained = F.try_divide(between_sum_squares, F.lit(global_stats.squares))
    agg_exprs = (
        F.count("*").alias("n_groups"),
        F.when(explained > 1, 1.0).otherwise(explained).alias("explained"),
    )
    return union_with_label(
        "attribute",
        {name: totals.agg(*agg_exprs) for name, totals in totals_by_attribute.items()},
    )


def _merge_totals(totals: DataFrame, *keys: Column | str) -> DataFrame:
    return totals.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )
