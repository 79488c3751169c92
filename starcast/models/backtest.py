"""Expanding-window backtest of the effects model: each year is predicted from all prior years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.functions.ratings import is_usable
from starcast.functions.times import year_rated
from starcast.models.effects import DEFAULT_PENALTY
from starcast.operators.frames import create_small_df
from starcast.operators.gathered import SkewPartitionedRows
from starcast.operators.lookup import Lookup
from starcast.storage import checkpoint


def yearly_backtest(ratings: DataFrame, lam: float = DEFAULT_PENALTY) -> DataFrame:
    """Return ``(year_rated, n_fitted, n_scored, n_unseen, rmse, rmse_mean)`` for each year except the first.

    A user or movie with no prior ratings gets effect 0, and its rows count as unseen. ``rmse_mean`` is the RMSE of
    predicting ``mu`` alone. All years are fitted at once by replicating each row for its own year and for every later
    year in which its user rated.
    """
    df = ratings.where(is_usable()).select(
        "user_id", "movie_id", "rating", year_rated().alias("year")
    )
    df = df.where(F.col("year").isNotNull())
    movie_years = checkpoint(
        df.groupBy("movie_id", "year").agg(
            F.count("*").alias("n"), F.sum("rating").alias("total")
        )
    )
    test_year = F.col("year_rated")
    exploded = (
        SkewPartitionedRows(df, "user_id")
        .with_totals(user_years=F.collect_set("year"))
        .withColumn("year_rated", F.explode("user_years"))
        .where(test_year >= F.col("year"))
        .join(F.broadcast(_prior_year_means(movie_years)), "year_rated")
    )
    as_of_condition = (F.col("through") < test_year) & F.coalesce(
        test_year <= F.col("next_year"), F.lit(True)
    )
    exploded = _cumulative_movie_totals(movie_years).join_to(
        exploded, condition=as_of_condition
    )

    is_test = F.col("year") == test_year
    deviation = F.col("rating") - F.col("mu")
    b_i = (F.col("movie_total") - F.col("n_i") * F.col("mu")) / (F.col("n_i") + lam)
    residual = deviation - F.coalesce(b_i, F.lit(0.0))
    user_years = exploded.groupBy("user_id", "year_rated", "n_fitted").agg(
        F.try_divide(
            F.sum(F.when(~is_test, residual)), F.count_if(~is_test) + lam
        ).alias("b_u"),
        F.count_if(is_test).alias("n_held"),
        F.count_if(is_test & F.isnull("n_i")).alias("n_unseen_movie"),
        F.sum(F.when(is_test, residual)).alias("residuals"),
        F.sum(F.when(is_test, residual * residual)).alias("residual_squares"),
        F.sum(F.when(is_test, deviation * deviation)).alias("deviation_squares"),
    )
    b_u = F.coalesce("b_u", F.lit(0.0))
    n_test = F.col("n_held")
    squared_errors = F.col("residual_squares") - b_u * (
        2 * F.col("residuals") - n_test * b_u
    )
    return user_years.groupBy("year_rated", "n_fitted").agg(
        F.sum(n_test).alias("n_scored"),
        F.sum(F.when(F.isnull("b_u"), n_test).otherwise(F.col("n_unseen_movie"))).alias(
            "n_unseen"
        ),
        F.sqrt(F.greatest(F.sum(squared_errors), F.lit(0.0)) / F.sum(n_test)).alias(
            "rmse"
        ),
        F.sqrt(F.sum("deviation_squares") / F.sum(n_test)).alias("rmse_mean"),
    )


def _prior_year_means(movie_years: DataFrame) -> DataFrame:
    """Return the count and mean of all ratings before each year. Collects one row per year, so at most 9,999."""
    means, prior_count, prior_total = [], 0, 0.0
    for year, n, total in sorted(
        movie_years.groupBy("year").agg(F.sum("n"), F.sum("total")).collect()
    ):
        if prior_count:
            means.append((year, prior_count, prior_total / prior_count))
        prior_count = prior_count + n
        prior_total = prior_total + total
    return create_small_df(
        movie_years.sparkSession, means, "year_rated int, n_fitted bigint, mu double"
    )


def _cumulative_movie_totals(movie_years: DataFrame) -> Lookup:
    """Return each movie's running totals ``through`` each year it was rated, with the ``next_year`` it was rated."""
    movie_window = Window.partitionBy("movie_id").orderBy("year")
    running_totals = movie_years.select(
        "movie_id",
        F.col("year").alias("through"),
        F.lead("year").over(movie_window).alias("next_year"),
        F.sum("n").over(movie_window).alias("n_i"),
        F.sum("total").over(movie_window).alias("movie_total"),
    )
    return Lookup.of(running_totals, "movie_id")
