"""Joint fitting of movie and user effects by regularized least squares."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import functions as F

from starcast.functions.literals import double_lit
from starcast.models.effects import DEFAULT_PENALTY, EffectsModel, TrainingSet
from starcast.operators.gathered import SkewPartitionedRows
from starcast.operators.lookup import Lookup
from starcast.storage import stage

# Stop after this many passes without improvement; only floating-point error remains by then.
_MAX_STALLED_PASSES = 8


def fit_joint_effects(
    training: TrainingSet, lam: float = DEFAULT_PENALTY, tolerance: float = 5e-4
) -> EffectsModel:
    """Fit by alternating least squares until no movie effect would change by more than ``tolerance`` if refitted.

    The rows are partitioned by user once, and only the movie effects are carried between passes. Plain alternation
    converges slowly on how a constant offset is split between movie and user effects, so each pass also shifts all
    movie effects by the optimal constant.

    With very large ratings, double precision may not reach the tolerance. If convergence stalls, the best effects so
    far are returned provided they are within twice the tolerance, or within one ULP of the largest rating as long as
    that is under one star. Otherwise an ``ArithmeticError`` is raised.
    """
    if lam <= 0 or tolerance <= 0:
        raise ValueError(
            "joint effects need a positive penalty and a positive tolerance"
        )
    movies = training.fit_movie_effects(lam).movies
    best_movies = movies
    best_step = math.inf
    n_stalled = 0
    with SkewPartitionedRows(training.rows, "user_id").kept() as by_user:
        while best_step > tolerance and n_stalled < _MAX_STALLED_PASSES:
            gradients = _compute_gradients(training, by_user, movies, lam)
            n_stalled += 1
            if (largest_step := gradients.measures.largest_step or 0.0) < best_step:
                best_movies, best_step, n_stalled = movies, largest_step, 0
            shift = double_lit(gradients.measures.shift)
            step = shift + (F.col("pull") - shift * F.col("relief")) / (
                F.col("n_i") + lam
            )
            movies = gradients.select("n_i", (F.col("b_i") + step).alias("b_i"))
    if best_step > 2 * tolerance and not best_step <= math.ulp(training.largest) < 1:
        raise ArithmeticError(
            f"the ratings are too large for effects within {tolerance}; the closest is {best_step}"
        )
    return training.fit_user_effects(EffectsModel(training.mu, float(lam), best_movies))


def _compute_gradients(
    training: TrainingSet, by_user: SkewPartitionedRows, movies: Lookup, lam: float
) -> Lookup:
    """Compute the objective's gradient for each movie effect, with user effects set to their optimal values.

    ``pull`` is the negative gradient (up to a constant factor) and is zero at the minimum. ``relief`` is the curvature
    along a uniform shift: the decrease in ``pull`` when all movie effects increase by one.
    """
    residual = F.col("rating") - double_lit(training.mu) - F.col("b_i")
    join_movie_effects = partial(training.join_movies, movies.select("b_i"))
    df = by_user.with_totals(
        join_movie_effects, n_u=F.count("*"), user_residual=F.sum(residual)
    )
    user_weight = F.col("n_u") + lam
    by_movie = df.groupBy("movie_id", "b_i").agg(
        F.count("*").alias("n_i"),
        (
            F.sum(residual - F.col("user_residual") / user_weight) - lam * F.col("b_i")
        ).alias("pull"),
        (lam + F.sum(lam / user_weight)).alias("relief"),
    )
    largest_step = F.max(F.abs("pull") / (F.col("n_i") + lam))
    # A checkpoint would propagate Spark's size estimate, which each pass with hot users squares until planning stalls.
    staged = stage(by_movie)
    return Lookup.of_stored(
        staged,
        "movie_id",
        shift=F.sum("pull") / F.sum("relief"),
        largest_step=largest_step,
    )
