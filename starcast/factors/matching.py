"""Exact top-k search over latent factors, for user recommendations and movie similarity.

Each task multiplies its rows by the broadcast movie factor matrix and keeps the top k, which avoids a cross join.
A matrix larger than ``MAX_MATRIX_BYTES`` is searched in shards of about that size, and the results are merged.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.factors.model import MAX_MATRIX_BYTES, FactorModel, broadcast_matrix
from starcast.factors.tasks.search import MATCH_SCHEMA, highest_products
from starcast.operators.frames import union_all
from starcast.operators.lookup import Lookup
from starcast.session import compute_task_count
from starcast.storage import checkpoint

_QUERIES_PER_TASK = 500_000


def recommend(
    model: FactorModel,
    ratings: DataFrame,
    k: int = 10,
    users: DataFrame | None = None,
    max_matrix_bytes: int = MAX_MATRIX_BYTES,
) -> DataFrame:
    """Return the top ``k`` movies per user as ``(user_id, place, movie_id, prediction)``.

    User-movie pairs present in ``ratings`` are excluded. Covers all users in the model, or only those that also
    appear in ``users`` if it is given.
    """
    user_factors = model.users
    if users is not None:
        user_factors = Lookup.of(
            user_factors.table.join(users, "user_id", "left_semi"), "user_id"
        )
        ratings = user_factors.select().join_to(ratings, "left_semi")
    excluded = (
        model.movies.select()
        .join_to(ratings, "left_semi")
        .select(F.col("user_id").alias("id"), "movie_id")
    )
    matches = _top_k_matches(user_factors, excluded, model.movies, k, max_matrix_bytes)
    return matches.select(
        "id", "scores", F.posexplode("movie_ids").alias("position", "movie_id")
    ).select(
        F.col("id").alias("user_id"),
        (F.col("position") + 1).alias("place"),
        "movie_id",
        F.get("scores", "position").alias("prediction"),
    )


def similar_movies(
    model: FactorModel, k: int = 10, max_matrix_bytes: int = MAX_MATRIX_BYTES
) -> DataFrame:
    """Return the movie table with each movie's ``k`` nearest neighbours (``similar_ids``) and cosine ``similarities``."""
    norm = F.sqrt(F.aggregate("factors", F.lit(0.0), lambda acc, x: acc + x * x))
    unit_vector = F.transform(
        "factors", lambda x: F.coalesce(F.try_divide(x, norm), F.lit(0.0))
    )
    normalized = model.movies.select(unit_vector.alias("factors"))
    self_pairs = normalized.table.select(F.col("movie_id").alias("id"), "movie_id")
    matches = _top_k_matches(normalized, self_pairs, normalized, k, max_matrix_bytes)
    return model.movies.table.join(
        matches.toDF("movie_id", "similar_ids", "similarities"), "movie_id"
    )


def _top_k_matches(
    queries: Lookup, excluded: DataFrame, movies: Lookup, k: int, max_matrix_bytes: int
) -> DataFrame:
    """Return ``(id, movie_ids, scores)`` for each query vector, skipping the ``(id, movie_id)`` pairs in ``excluded``."""
    n_shards = math.ceil(movies.n_bytes / max_matrix_bytes)
    if n_shards <= 1:
        return _broadcast_top_k(queries, excluded, movies.table, k)
    shard_id = F.pmod(F.xxhash64("movie_id"), F.lit(n_shards))
    shard_matches = union_all(
        _broadcast_top_k(
            queries,
            excluded.where(shard_id == shard),
            movies.table.where(shard_id == shard),
            k,
        )
        for shard in range(n_shards)
    )
    candidates = F.flatten(F.collect_list(F.arrays_zip("scores", "movie_ids")))
    merged = shard_matches.groupBy("id").agg(
        F.slice(F.sort_array(candidates, asc=False), 1, k).alias("best")
    )
    return merged.select("id", "best.movie_ids", "best.scores")


def _broadcast_top_k(
    queries: Lookup, excluded: DataFrame, movies: DataFrame, k: int
) -> DataFrame:
    """Find the top ``k`` matches among movies that fit in a broadcast, which also bounds each exclusion list."""
    exclusion_lists = excluded.groupBy("id").agg(
        F.collect_set("movie_id").alias("excluded")
    )
    query_df = (
        queries.table.select(F.col(queries.key).alias("id"), "factors")
        .repartition(
            compute_task_count(movies.sparkSession, queries.n_rows, _QUERIES_PER_TASK),
            "id",
        )
        .join(exclusion_lists, "id", "left")
        .withColumn("excluded", F.coalesce("excluded", F.array().cast("array<bigint>")))
    )
    matrix = broadcast_matrix(movies)
    try:
        return checkpoint(
            query_df.mapInArrow(
                partial(highest_products, movies=matrix, k=k), MATCH_SCHEMA
            )
        )
    finally:
        matrix.destroy()
