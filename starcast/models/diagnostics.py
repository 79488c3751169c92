"""Error analysis and significance tests for the effects models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.literals import double_lit
from starcast.functions.ratings import RATING_SCALE
from starcast.functions.text import explode_genres
from starcast.models.effects import DEFAULT_PENALTY, TrainingSet
from starcast.models.evaluation import error, rmse
from starcast.operators.interactions import usable_triples
from starcast.operators.lookup import Lookup
from starcast.operators.quantiles import approximate_quantiles

ERROR_PERCENTILES = (50, 75, 90, 95, 99)

# Maps each model to the simpler baseline it is compared against.
BASELINES = {
    "movie": "mean",
    "movie_user": "movie",
    "regularized_movie": "movie",
    "regularized_movie_user": "movie_user",
}

# Critical z-score for a two-sided test at the 5% significance level.
_Z_CRITICAL = 1.96


def predict_all_models(
    training: TrainingSet, held_out: DataFrame, lam: float = DEFAULT_PENALTY
) -> DataFrame:
    """Return held-out rows whose ids were seen in training, with ``n_i``, ``n_u`` and a prediction column per model.

    Unregularized and regularized user effects are computed in a single pass over the training rows.
    """
    mu = double_lit(training.mu)
    s = F.col("s")
    n_i = F.col("n_i")
    n_u = F.col("n_u")
    movie_predictions = (mu + s / n_i).alias("movie"), (mu + s / (n_i + lam)).alias(
        "regularized_movie"
    )
    movies = training.movies.select("n_i", *movie_predictions)
    users = movies.join_to(training.rows).groupBy("user_id")
    users = users.agg(
        F.count("*").alias("n_u"),
        F.sum(error("movie")).alias("plain_rest"),
        F.sum(error("regularized_movie")).alias("regularized_rest"),
    )
    joined = movies.join_to(
        Lookup.of(users, "user_id").join_to(usable_triples(held_out), "inner"), "inner"
    )
    user_predictions = {
        "movie_user": F.col("movie") + F.col("plain_rest") / n_u,
        "regularized_movie_user": F.col("regularized_movie")
        + F.col("regularized_rest") / (n_u + lam),
    }
    return joined.withColumns({"mean": mu, **user_predictions}).drop(
        "plain_rest", "regularized_rest"
    )


def error_by_support(predictions: DataFrame) -> DataFrame:
    """Compute the RMSE of :func:`predict_all_models` output by order of magnitude of movie and user rating counts."""
    return predictions.groupBy(
        _order_of_magnitude("n_i").alias("movie_support"),
        _order_of_magnitude("n_u").alias("user_support"),
    ).agg(
        F.count("*").alias("n_scored"),
        rmse("movie_user").alias("rmse_plain"),
        rmse("regularized_movie_user").alias("rmse_regularized"),
    )


def _order_of_magnitude(count_col: str) -> Column:
    """Round a positive count down to a power of ten."""
    return F.pow(10, F.floor(F.log10(count_col))).cast("bigint")


def compare_to_baselines(
    predictions: DataFrame, baselines: Mapping[str, str] = BASELINES
) -> DataFrame:
    """Compute the reduction in mean squared error of each prediction column relative to its baseline column.

    A user's errors are correlated, so ``standard_error`` is clustered by user. It requires at least two users.
    """
    gains = (
        F.sum(error(baseline) ** 2 - error(model) ** 2).alias(model)
        for model, baseline in baselines.items()
    )
    by_user = predictions.groupBy("user_id").agg(
        F.count("*").cast("double").alias("n"), *gains
    )

    def summarize_model(model: str) -> Column:
        gain, n = F.col(model), F.col("n")
        mean = F.sum(gain) / F.sum(n)
        sum_of_squares = (
            F.sum(gain * gain) - 2 * mean * F.sum(gain * n) + mean * mean * F.sum(n * n)
        )
        return F.struct(
            F.lit(model).alias("model"),
            F.lit(baselines[model]).alias("baseline"),
            F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("n_scored"),
            mean.alias("mse_gain"),
            F.when(
                F.count("*") > 1,
                F.sqrt(F.greatest(sum_of_squares, F.lit(0.0))) / F.sum(n),
            ).alias("standard_error"),
        )

    summaries = by_user.agg(
        F.array(*map(summarize_model, baselines)).alias("summaries")
    ).select(F.inline("summaries"))
    ci_lower_bound = F.col("mse_gain") - _Z_CRITICAL * F.col("standard_error")
    return summaries.withColumn("is_significant", F.round(ci_lower_bound, 9) > 0)


def error_by_genre(scored: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute mean error and RMSE per genre. Errors are pre-aggregated by movie before genres are exploded."""
    by_movie = scored.groupBy("movie_id").agg(
        F.count("*").alias("n"),
        F.sum(error()).alias("errors"),
        F.sum(error() * error()).alias("squares"),
    )
    by_genre = (
        by_movie.join(movies, "movie_id", "left")
        .withColumn("genre", explode_genres())
        .groupBy("genre")
    )
    return by_genre.agg(
        F.sum("n").alias("n_scored"),
        (F.sum("errors") / F.sum("n")).alias("mean_error"),
        F.sqrt(F.sum("squares") / F.sum("n")).alias("rmse"),
    )


def error_quantiles(
    scored: DataFrame, percentiles: Sequence[int] = ERROR_PERCENTILES
) -> DataFrame:
    """Return approximate quantiles of the absolute error as ``(pct, n_scored, abs_error)``."""
    return approximate_quantiles(scored, F.abs(error()), percentiles).toDF(
        "pct", "n_scored", "abs_error"
    )


def calibration(scored: DataFrame) -> DataFrame:
    """Compute mean prediction, mean rating, and raw and clipped RMSE per half-star prediction bucket (``stars``)."""
    stars = F.floor(F.round(2 * F.col("prediction"), 9) + 0.5) / 2
    clipped = F.least(
        F.greatest("prediction", F.lit(min(RATING_SCALE))), F.lit(max(RATING_SCALE))
    )
    return scored.groupBy(stars.alias("stars")).agg(
        F.count("*").alias("n_scored"),
        F.avg("prediction").alias("mean_prediction"),
        F.avg("rating").alias("mean_rating"),
        rmse().alias("rmse"),
        rmse(clipped).alias("rmse_clipped"),
    )
