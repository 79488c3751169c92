"""Operators on the user-movie interaction matrix: metadata enrichment, activity filters and contiguous indexing."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.ratings import is_usable
from starcast.operators.frames import union_users_and_movies
from starcast.operators.gathered import SkewPartitionedRows
from starcast.operators.lookup import Lookup
from starcast.operators.ordering import with_row_number
from starcast.session import run_concurrently
from starcast.storage import checkpoint

# Minimum number of ratings for a user to count as active.
ACTIVE_USER_RATINGS = 100


def enrich_with_movies(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Left join the movie catalogue, which must have unique ids. Its columns are null for unmatched rows."""
    return Lookup.of_stored(movies, "movie_id").join_to(df)


def count_by(df: DataFrame, key: str) -> DataFrame:
    """Return the row count ``n`` per key, treating null as its own group."""
    return df.groupBy(key).agg(F.count("*").alias("n"))


def filter_by_group_size(df: DataFrame, key: str, min_rows: int) -> DataFrame:
    """Keep the rows whose key has at least ``min_rows`` rows, treating null as its own group."""
    frequent_keys = count_by(df, key).where(F.col("n") >= min_rows).select(key)
    return Lookup.of(frequent_keys, key).join_to(df, "left_semi", null_matches=True)


def usable_triples(ratings: DataFrame) -> DataFrame:
    """Return ``(user_id, movie_id, rating)`` for the rows usable by a model, keeping duplicates."""
    return ratings.where(is_usable()).select("user_id", "movie_id", "rating")


def pair_totals(ratings: DataFrame) -> DataFrame:
    """Return the count ``n`` and sum ``total`` of usable ratings for each user-movie pair."""
    pairs = usable_triples(ratings).groupBy("user_id", "movie_id")
    return pairs.agg(F.count("*").alias("n"), F.sum("rating").alias("total"))


def index_triples(ratings: DataFrame) -> DataFrame:
    """Return :func:`usable_triples` with contiguous, zero-based ``user_index`` and ``movie_index`` columns."""
    triples = usable_triples(ratings)

    def build_index(key: str, index_col: str) -> Lookup:
        numbered = with_row_number(triples.select(key).distinct(), [key], index_col)
        return Lookup.of(numbered.withColumn(index_col, F.col(index_col) - 1), key)

    users, movies = run_concurrently(
        ratings.sparkSession,
        partial(build_index, "user_id", "user_index"),
        partial(build_index, "movie_id", "movie_index"),
    )
    return movies.join_to(users.join_to(triples))


def compute_k_core(ratings: DataFrame, min_partners: int = 10) -> DataFrame:
    """Return the k-core of the user-movie graph as ``(side, id, n_partners)``.

    This is the largest subgraph in which every user and movie has degree at least ``min_partners``. Each pass prunes
    the edges of low-degree movies, then those of low-degree users, and carries only the remaining edges forward.
    Iteration stops when a pass removes no movies.
    """
    has_min_degree = F.col("n_partners") >= min_partners

    def find_eligible_movies(pairs: DataFrame) -> Lookup:
        return Lookup.of(
            pairs.groupBy("movie_id")
            .agg(F.count("*").alias("n_partners"))
            .where(has_min_degree),
            "movie_id",
        )

    edges = usable_triples(ratings).drop("rating")
    movies = find_eligible_movies(edges)
    by_user = SkewPartitionedRows(edges, "user_id", merge=lambda df: df.distinct())
    while True:
        edges_with_degree = by_user.with_totals(
            partial(movies.join_to, how="left_semi"), n_partners=F.count("*")
        )
        remaining_edges = checkpoint(edges_with_degree.where(has_min_degree))
        previous_movies = movies
        movies = find_eligible_movies(remaining_edges)
        if movies.n_rows == previous_movies.n_rows:
            return union_users_and_movies(
                remaining_edges.select("user_id", "n_partners").distinct(), movies.table
            )
        by_user = SkewPartitionedRows(
            remaining_edges.drop("n_partners"), "user_id", hot_keys=by_user.hot_keys
        )
