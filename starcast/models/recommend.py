"""Top-k recommendations from the effects model.

A user effect shifts all of that user's predictions equally, so all users share one global movie ranking. Each user's
recommendations are that ranking minus the movies they have rated, which avoids a cross join of users and movies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.functions.literals import double_lit
from starcast.models.effects import DEFAULT_PENALTY, EffectsModel, TrainingSet
from starcast.operators.frames import union_all
from starcast.operators.interactions import usable_triples
from starcast.operators.lookup import Lookup
from starcast.operators.ordering import with_row_number
from starcast.storage import checkpoint

# Minimum rating for a movie to count as liked.
LIKED_FROM = 4.0

_FIRST_PAGE, _LATER_PAGES = 256, 65_536


def _rounded_movie_effect() -> Column:
    """Round ``b_i`` to nine decimals so that floating-point summation order cannot affect the ranking."""
    return F.round("b_i", 9)


def recommend(
    model: EffectsModel, rated: DataFrame, k: int = 10, users: DataFrame | None = None
) -> DataFrame:
    """Return each user's top ``k`` movies, excluding those in ``rated``, as ``(user_id, place, movie_id, prediction)``.

    Covers all fitted users, optionally restricted to the distinct ids in ``users``. The ranking is paginated: the
    first page is enough for nearly all users, and later pages are read until everyone has ``k`` recommendations or
    the ranking is exhausted.
    """
    order = [_rounded_movie_effect().desc(), "movie_id"]
    ranking = Lookup.of(
        with_row_number(model.movies.table.select("movie_id", "b_i"), order, "rank"),
        "movie_id",
    )
    pending_users = model.users.table.select(
        "user_id", "b_u", F.lit(0).alias("n_placed")
    )
    if users is not None:
        pending_users = pending_users.join(users, "user_id", "left_semi")
    rated = rated.select("user_id", "movie_id")

    pages = []
    first = 1
    last = min(max(_FIRST_PAGE, 2 * k), ranking.n_rows)
    while True:
        page = checkpoint(
            _pick_unrated_from_page(pending_users, rated, ranking, first, last, k)
        )
        pages.append(page)
        pending_users = page.withColumn(
            "n_placed", F.col("n_placed") + F.size("picks")
        ).drop("picks")
        pending_users = pending_users.where(F.col("n_placed") < k)
        pending_ids = Lookup.of_stored(pending_users.select("user_id"), "user_id")
        if pending_ids.n_rows == 0 or last == ranking.n_rows:
            break
        rated = pending_ids.join_to(rated, "left_semi")
        first = last + 1
        last = min(last + _LATER_PAGES, ranking.n_rows)

    picks = union_all(pages).select(
        "user_id", "b_u", "n_placed", F.posexplode("picks").alias("position", "rank")
    )
    return (
        ranking.by("rank")
        .join_to(picks)
        .select(
            "user_id",
            (F.col("n_placed") + F.col("position") + 1).alias("place"),
            "movie_id",
            (double_lit(model.mu) + F.col("b_i") + F.col("b_u")).alias("prediction"),
        )
    )


def _pick_unrated_from_page(
    users: DataFrame, rated: DataFrame, ranking: Lookup, first: int, last: int, k: int
) -> DataFrame:
    """Add ``picks``: each user's top unrated ranks from ``first`` to ``last``, up to the number still needed."""
    page = ranking.select("rank").where(F.col("rank").between(first, last))
    seen_by_user = (
        page.join_to(rated, "inner")
        .groupBy("user_id")
        .agg(F.collect_set("rank").alias("seen"))
    )
    seen = F.coalesce("seen", F.array().cast("array<int>"))
    candidate_ranks = F.sequence(
        F.lit(first), F.least(F.lit(last), first + F.size(seen) + k - 1)
    )
    n_remaining = k - F.col("n_placed") if first <= last else F.lit(0)
    picks = F.slice(F.array_except(candidate_ranks, seen), F.lit(1), n_remaining)
    return (
        users.join(seen_by_user, "user_id", "left")
        .withColumn("picks", picks)
        .drop("seen")
    )


def liked_movies(held_out: DataFrame, min_rating: float = LIKED_FROM) -> DataFrame:
    """Return the distinct ``(user_id, movie_id)`` pairs with a rating of at least ``min_rating``."""
    return (
        usable_triples(held_out)
        .where(F.col("rating") >= min_rating)
        .drop("rating")
        .distinct()
    )


def hit_rates(
    recommendations: DataFrame, liked: DataFrame, users: DataFrame, max_k: int = 10
) -> DataFrame:
    """Compute hit counts, precision@k and recall@k against the ``liked`` movies, for ``k`` from 1 to ``max_k``.

    Precision and recall are averaged over the distinct ``users`` with at least one liked movie.
    """
    recommended = recommendations.select("user_id", "movie_id", "place")
    k_values = range(1, max_k + 1)
    by_user = (
        liked.join(recommended, ["user_id", "movie_id"], "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_liked"),
            *(F.count_if(F.col("place") <= k).alias(f"hits_{k}") for k in k_values),
        )
    )

    def compute_metrics(k: int) -> Column:
        n_users = F.count("*")
        n_hits = F.coalesce(F.sum(f"hits_{k}"), F.lit(0))
        return F.struct(
            F.lit(k).alias("k"),
            n_users.alias("n_users"),
            n_hits.alias("n_hits"),
            F.try_divide(n_hits, k * n_users).alias("precision_at_k"),
            F.avg(F.col(f"hits_{k}") / F.col("n_liked")).alias("recall_at_k"),
        )

    metrics = by_user.join(users, "user_id", "left_semi").agg(
        F.array(*map(compute_metrics, k_values)).alias("rates")
    )
    return metrics.select(F.inline("rates"))


def best_and_worst_movies(
    training: TrainingSet,
    penalties: Sequence[float] = (0.0, DEFAULT_PENALTY),
    k: int = 10,
) -> DataFrame:
    """Return the top and bottom ``k`` movies by effect for each penalty, breaking ties by ascending id."""
    effects = union_all(
        training.fit_movie_effects(lam).movies.table.withColumn("lam", double_lit(lam))
        for lam in penalties
    ).withColumn("direction", F.explode(F.lit(["best", "worst"])))
    sort_key = F.when(F.col("direction") == "best", -_rounded_movie_effect()).otherwise(
        _rounded_movie_effect()
    )
    rank = F.row_number().over(
        Window.partitionBy("lam", "direction").orderBy(sort_key, "movie_id")
    )
    return effects.select(
        "lam", "direction", rank.alias("place"), "movie_id", "n_i", "b_i"
    ).where(F.col("place") <= k)
