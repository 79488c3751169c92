"""Matrix factorization by alternating least squares (Zhou et al., 2008).

Each pass solves the user factors with the movie factors fixed, then the reverse. An id's normal equations are a sum
over its ratings, so tasks pre-aggregate them and only the partial sums are shuffled. A skewed movie or user with a
third of all ratings therefore costs no more to solve than any other, and 64-bit ids are supported.
MLlib's ``ALS`` offers neither: it shuffles all ratings of an id to one task and requires 32-bit keys.

The L2 penalty shrinks user and movie factors towards two points whose product is the mean rating, rather than
towards zero. Predictions for an id with few ratings thus stay near the mean instead of being biased low.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.factors.model import (
    MAX_MATRIX_BYTES,
    FactorModel,
    broadcast_matrix,
    dot_product,
)
from starcast.factors.tasks.batches import EQUATION_SCHEMA, FACTOR_SCHEMA
from starcast.factors.tasks.blocks import (
    BLOCK_SCHEMA,
    ERROR_SCHEMA,
    Work,
    movie_shares,
    pack_blocks,
    squared_errors,
    user_factors,
    with_all_movies,
    with_own_movies,
)
from starcast.factors.tasks.least_squares import Ridge
from starcast.factors.tasks.shares import Shares
from starcast.models.effects import TrainingSet
from starcast.operators.frames import split_by_condition, union_all
from starcast.operators.gathered import SkewPartitionedRows
from starcast.operators.interactions import pair_totals, usable_triples
from starcast.operators.lookup import Lookup
from starcast.session import compute_task_count
from starcast.storage import cached, checkpoint, cleanup_shuffle_files

# Default number of passes and random seed for a full fit.
PASSES = 30
SEED = 123

_INITIAL_SPREAD = 0.15
_MIN_TASKS = 2

# A block is about 10 MB. In each pass, a task processes up to 16 blocks sequentially.
_BLOCK_PAIRS = 500_000
_MIN_TASK_ROWS, _TASK_ROWS = 2_000_000, 7_900_000

# Maximum number of factor values shuffled to one block when the movie factors are too large to broadcast.
_BLOCK_FACTORS = 32 << 20

# For ratings up to this magnitude, partial sums are shuffled as float32: rounding error is far below the penalty.
_MODERATE_RATING = 1_000

_OVERFLOW = "some ratings are too large for a factor model in double precision"


@dataclass(frozen=True)
class FactorSettings:
    """Model rank and L2 regularization, which is ``prior + penalty * n`` for an id with ``n`` ratings."""

    n_factors: int = 10
    penalty: float = 0.04
    prior: float = 2.5

    def __post_init__(self):
        if (
            self.n_factors < 1
            or min(self.penalty, self.prior) < 0
            or self.penalty + self.prior == 0
        ):
            raise ValueError(
                f"a factor model needs at least one factor and a positive penalty: {self}"
            )


def fit_factors(
    training: TrainingSet,
    settings: FactorSettings = FactorSettings(),
    passes: int = PASSES,
    seed: int = SEED,
    max_matrix_bytes: int = MAX_MATRIX_BYTES,
) -> FactorModel:
    """Fit one model. For a given seed, it is reproducible to about six digits across row orders and partitionings."""
    return fit_stacked_models(training, [settings], [passes], seed, max_matrix_bytes)


def fit_stacked_models(
    training: TrainingSet,
    settings: Sequence[FactorSettings],
    stops: Sequence[int],
    seed: int = SEED,
    max_matrix_bytes: int = MAX_MATRIX_BYTES,
) -> FactorModel:
    """Fit several models in the same passes over the data, taking a snapshot after each pass count in ``stops``.

    The result concatenates their factors into one array, ordered by ascending stop and then by setting.
    Factors are always finite: ratings large enough to overflow double precision raise an ``OverflowError``.
    """
    with ExitStack() as exit_stack:
        als, movies = _fit_movie_factors(
            training, settings, stops, seed, max_matrix_bytes, exit_stack
        )
        ridges = build_centred_ridges([*settings] * len(set(stops)), training.mu)
        users = _finite_factor_lookup(als.fit_users(movies.table, ridges), "user_id")
        return FactorModel(
            training.mu, sum(ridge.size for ridge in ridges), users, movies
        )


def compute_held_out_rmse(
    training: TrainingSet,
    held_out_df: DataFrame,
    settings: Sequence[FactorSettings],
    passes: int,
    seed: int = SEED,
    max_matrix_bytes: int = MAX_MATRIX_BYTES,
) -> list[float | None]:
    """Return each setting's RMSE on the held-out rows whose user and movie were fitted, or None if there are none.

    The models match those of :func:`fit_stacked_models`. Their user factors would be many times larger than the
    ratings, so they are never materialized: held-out rows are packed into their user's block and scored by the task
    that solves that user. Task sizing assumes at most about as many held-out rows as training rows.
    """
    with ExitStack() as exit_stack:
        als, movies = _fit_movie_factors(
            training,
            settings,
            [passes],
            seed,
            max_matrix_bytes,
            exit_stack,
            held_out_df,
        )
        error_sums_df = als.squared_errors(
            movies.table, build_centred_ridges(settings, training.mu)
        )
        mse_cols = (
            F.try_divide(F.sum(F.get("squares", i)), F.sum("n"))
            for i in range(len(settings))
        )
        rmses = list(error_sums_df.agg(*map(F.sqrt, mse_cols)).first())
    if any(math.isnan(rmse or 0.0) for rmse in rmses):
        raise OverflowError(_OVERFLOW)
    return rmses


def build_centred_ridges(
    settings: Sequence[FactorSettings], mu: float | None
) -> list[Ridge]:
    """Build each stacked model's user-side ridge regression, centred so that ids without ratings predict ``mu``."""
    centre = math.copysign(math.sqrt(abs(mu)), mu) if mu else 0.0
    offsets = accumulate((setting.n_factors for setting in settings), initial=0)
    return [
        Ridge(offset, cfg.n_factors, cfg.penalty, cfg.prior, centre)
        for offset, cfg in zip(offsets, settings)
    ]


def init_factors(key: str, ridges: Sequence[Ridge], seed: int = SEED) -> Column:
    """Initialize factors near the centre, with deterministic noise hashed from the seed and the id."""
    noise_scale = _INITIAL_SPREAD / 2**63
    factor_exprs = ", ".join(
        f"{ridge.centre if i == 0 else 0.0}D + {noise_scale}D * xxhash64({int(seed)}L, {key}, {i})"
        for ridge in ridges
        for i in range(ridge.size)
    )
    return F.expr(f"array({factor_exprs})").alias("factors")


def solve_factors(
    pairs: DataFrame,
    key: str,
    fixed_factors: Lookup,
    ridges: Sequence[Ridge],
    prior_df: DataFrame | None = None,
) -> DataFrame:
    """Return the least-squares ``(key, n, factors)`` for the pair totals, holding the other side's factors fixed.

    Pairs with no match in ``fixed_factors`` are dropped. ``prior_df`` adds normal equations for additional ratings.
    """
    shares = Shares([ridge.of_side(key) for ridge in ridges])
    equations_df = _build_partial_equations(pairs, key, fixed_factors, shares)
    return _solve_normal_equations(
        equations_df if prior_df is None else equations_df.union(prior_df), key, shares
    )


def fit_new_users(
    model: FactorModel, ratings: DataFrame, penalty: float = 0.1
) -> DataFrame:
    """Return ``(user_id, n, factors)`` for users missing from the model, using their ``n`` ratings of fitted movies.

    Movie factors are held fixed. A user's factors minimize their squared error plus ``penalty * n`` times
    their squared L2 norm.
    """
    pairs = pair_totals(model.users.select().join_to(ratings, "left_anti"))
    return solve_factors(
        pairs, "user_id", model.movies, [Ridge(0, model.n_factors, penalty)]
    )


def _fit_movie_factors(
    training: TrainingSet,
    settings: Sequence[FactorSettings],
    stops: Sequence[int],
    seed: int,
    max_matrix_bytes: int,
    exit_stack: ExitStack,
    held_out_df: DataFrame | None = None,
) -> tuple[_BroadcastALS | _ShuffleALS, Lookup]:
    """Return the ALS solver, whose ratings stay cached until ``exit_stack`` closes, and every stop's movie factors."""
    if min(stops) < 1:
        raise ValueError("a factor model needs at least one pass")
    total_factors = sum(setting.n_factors for setting in settings)
    ridges = build_centred_ridges(settings, training.mu)
    dtype = np.float32 if training.largest <= _MODERATE_RATING else np.float64
    shares = Shares([ridge.of_side("movie_id") for ridge in ridges], dtype)
    can_broadcast = (
        training.movies.n_rows * total_factors * len(stops) * 8 <= max_matrix_bytes
    )
    als = (_BroadcastALS if can_broadcast else _ShuffleALS)(
        training, held_out_df, ridges, exit_stack
    )
    movies = training.movies.table.select(
        "movie_id", init_factors("movie_id", shares.ridges, seed)
    )
    snapshots = []
    for pass_number in range(1, max(stops) + 1):
        movies = _solve_normal_equations(
            als.movie_shares(movies, ridges, shares), "movie_id", shares
        )
        if pass_number in stops:
            movies = _materialize_factors(movies)
            snapshots.append(movies)
    return als, _finite_factor_lookup(reduce(_concat_factors, snapshots), "movie_id")


def _materialize_factors(movies: DataFrame) -> DataFrame:
    checkpointed_df = checkpoint(movies)
    cleanup_shuffle_files(movies)
    return checkpointed_df


def _build_partial_equations(
    pairs: DataFrame, key: str, fixed_factors: Lookup, shares: Shares
) -> DataFrame:
    df = (
        fixed_factors.select("factors")
        .join_to(pairs, "inner")
        .select(F.col(key).alias("id"), "n", "total", "factors")
    )
    return df.mapInArrow(shares.of_pairs, EQUATION_SCHEMA)


def _solve_normal_equations(
    equations_df: DataFrame, key: str, shares: Shares
) -> DataFrame:
    sorted_df = equations_df.repartition("id").sortWithinPartitions("id")
    return sorted_df.mapInArrow(shares.solve, FACTOR_SCHEMA).withColumnRenamed(
        "id", key
    )


def _finite_factor_lookup(table: DataFrame, key: str) -> Lookup:
    # Spark orders NaN above all other values, so the maximum also detects NaN.
    lookup = Lookup.of(
        table,
        key,
        largest=F.max(F.greatest(F.array_max("factors"), -F.array_min("factors"))),
    )
    if not math.isfinite(lookup.measures.largest or 0.0):
        raise OverflowError(_OVERFLOW)
    return lookup


def _concat_factors(left: DataFrame, right: DataFrame) -> DataFrame:
    joined_df = left.join(
        right.select("movie_id", F.col("factors").alias("later")), "movie_id"
    )
    return joined_df.select(
        "movie_id", "n", F.concat("factors", "later").alias("factors")
    )


def _rows_per_task(n_movies: int, ridges: Sequence[Ridge]) -> int:
    """Return just enough rows for a task's input to outweigh its partial sums: blocks reach Python in large batches."""
    return min(
        max(2 * n_movies * Shares(ridges).summed_size, _MIN_TASK_ROWS), _TASK_ROWS
    )


def _tasks_per_pass(training: TrainingSet, ridges: Sequence[Ridge]) -> int:
    # A task emits a partial sum per movie, up to the size of k / 2 users' factors, so it should hold twice as many ratings.
    efficient_tasks = 1 + training.n_rows // (
        max(ridge.size for ridge in ridges) * max(training.movies.n_rows, 1)
    )
    task_rows = _rows_per_task(training.movies.n_rows, ridges)
    target_tasks = max(
        efficient_tasks, math.ceil(training.n_rows / task_rows), _MIN_TASKS
    )
    return min(
        target_tasks, compute_task_count(training.spark, training.n_rows, task_rows)
    )


def _blocks_per_task(training: TrainingSet, ridges: Sequence[Ridge]) -> int:
    return max(
        math.ceil(training.n_rows / (_tasks_per_pass(training, ridges) * _BLOCK_PAIRS)),
        1,
    )


def _group_pairs_by_user(
    training: TrainingSet, held_out_df: DataFrame | None, ridges: Sequence[Ridge]
) -> tuple[DataFrame, DataFrame | None]:
    """Return non-skewed users' ratings partitioned by user, and the pair totals of hot users (None if there are none).

    Sorting needs many times the memory of the packed pairs, so each partition holds only about one block. Duplicate
    pairs are merged when the block is packed.
    """
    df, flag_cols = training.rows, []
    if held_out_df is not None:
        splits = {False: df, True: usable_triples(held_out_df)}
        flag_cols = ["is_held"]
        df = union_all(
            split_df.withColumn("is_held", F.lit(is_held))
            for is_held, split_df in splits.items()
        )
    by_user = SkewPartitionedRows(
        df,
        "user_id",
        n_tasks=_tasks_per_pass(training, ridges) * _blocks_per_task(training, ridges),
    )
    pair_cols = ["user_id", "movie_id", *flag_cols]
    n = F.count("*")
    rating = F.col("rating").cast("double")
    ordinary_df = by_user.ordinary.select(*pair_cols, rating.alias("total"))
    if by_user.hot is None:
        return ordinary_df, None
    agg_exprs = (
        n.alias("n"),
        F.sum(rating).alias("total"),
        (F.var_pop(rating) * n).alias("spread"),
    )
    return ordinary_df, by_user.hot.groupBy(*pair_cols).agg(*agg_exprs)


def _blocks_of(pairs: DataFrame, block_pairs: int) -> DataFrame:
    return pairs.sortWithinPartitions("user_id").mapInArrow(
        partial(pack_blocks, block_pairs=block_pairs), BLOCK_SCHEMA
    )


class _BroadcastALS:
    """ALS solver for movie factors that are small enough to broadcast.

    Ratings are cached in blocks, with each user in a single block. Tasks solve their users locally, so neither ratings
    nor user factors are shuffled between passes. Once duplicates are merged, a user has at most one pair per movie.
    """

    def __init__(
        self,
        training: TrainingSet,
        held_out_df: DataFrame | None,
        ridges: Sequence[Ridge],
        exit_stack: ExitStack,
    ):
        ordinary_df, hot_df = _group_pairs_by_user(training, held_out_df, ridges)
        block_pairs = _BLOCK_PAIRS if held_out_df is None else 2 * _BLOCK_PAIRS
        blocks_df = _blocks_of(ordinary_df, block_pairs)
        if _blocks_per_task(training, ridges) > 1:
            tagged_df = blocks_df.withColumn("packed_by", F.spark_partition_id())
            blocks_df = tagged_df.repartitionById(
                _tasks_per_pass(training, ridges), "packed_by"
            ).drop("packed_by")
        if hot_df is not None:
            blocks_df = blocks_df.union(
                _blocks_of(hot_df.repartition("user_id"), block_pairs)
            )
        self._blocks = exit_stack.enter_context(cached(blocks_df))
        self._matrix = None
        exit_stack.callback(self._release_matrix)

    def movie_shares(
        self, movies: DataFrame, ridges: Sequence[Ridge], shares: Shares
    ) -> DataFrame:
        return self._over_blocks(
            partial(movie_shares, ridges=ridges, shares=shares), EQUATION_SCHEMA, movies
        )

    def fit_users(self, movies: DataFrame, ridges: Sequence[Ridge]) -> DataFrame:
        users_df = self._over_blocks(
            partial(user_factors, ridges=ridges), FACTOR_SCHEMA, movies
        )
        return users_df.withColumnRenamed("id", "user_id")

    def squared_errors(self, movies: DataFrame, ridges: Sequence[Ridge]) -> DataFrame:
        return self._over_blocks(
            partial(squared_errors, ridges=ridges), ERROR_SCHEMA, movies, "held_out"
        )

    def _over_blocks(
        self, work: Work, schema: str, movies: DataFrame, *extra_cols: str
    ) -> DataFrame:
        matrix = broadcast_matrix(movies)
        self._release_matrix()
        self._matrix = matrix
        blocks_df = self._blocks.select("block", *extra_cols)
        return blocks_df.mapInArrow(
            partial(with_all_movies, movies=matrix, work=work), schema
        )

    def _release_matrix(self) -> None:
        if self._matrix is not None:
            self._matrix.destroy()


class _ShuffleALS:
    """ALS solver for any number of movies: blocks stay cached, and each receives only its movies' factors by shuffle.

    A hot user may have rated more movies than fit in a block, so hot users' pairs are joined to the factors instead.
    """

    def __init__(
        self,
        training: TrainingSet,
        held_out_df: DataFrame | None,
        ridges: Sequence[Ridge],
        exit_stack: ExitStack,
    ):
        ordinary_df, hot_df = _group_pairs_by_user(training, held_out_df, ridges)
        block_pairs = min(
            _BLOCK_PAIRS, _BLOCK_FACTORS // sum(ridge.size for ridge in ridges)
        )
        n_tasks = compute_task_count(training.spark, training.n_rows, block_pairs)
        blocks_df = _blocks_of(ordinary_df, block_pairs).repartition(
            n_tasks, "first_user"
        )
        self._blocks = exit_stack.enter_context(cached(blocks_df))
        routes_df = blocks_df.select(
            F.col("first_user").alias("wanted_by"),
            F.explode("movie_ids").alias("movie_id"),
        )
        self._routes = exit_stack.enter_context(
            cached(routes_df.repartition(n_tasks, "movie_id"))
        )
        self._hot = None if hot_df is None else exit_stack.enter_context(cached(hot_df))
        self._hot_held_out = None
        if self._hot is not None and held_out_df is not None:
            self._hot_held_out, self._hot = split_by_condition(
                self._hot, F.col("is_held")
            )
        self._n_tasks = n_tasks

    def movie_shares(
        self, movies: DataFrame, ridges: Sequence[Ridge], shares: Shares
    ) -> DataFrame:
        movies = _materialize_factors(movies)
        ordinary_df = self._over_blocks(
            partial(movie_shares, ridges=ridges, shares=shares), EQUATION_SCHEMA, movies
        )
        if self._hot is None:
            return ordinary_df
        hot_users = Lookup.of(self._hot_users(movies, ridges), "user_id")
        return ordinary_df.union(
            _build_partial_equations(self._hot, "movie_id", hot_users, shares)
        )

    def fit_users(self, movies: DataFrame, ridges: Sequence[Ridge]) -> DataFrame:
        users_df = self._over_blocks(
            partial(user_factors, ridges=ridges), FACTOR_SCHEMA, movies
        )
        users_df = users_df.withColumnRenamed("id", "user_id")
        return (
            users_df
            if self._hot is None
            else users_df.union(self._hot_users(movies, ridges))
        )

    def squared_errors(self, movies: DataFrame, ridges: Sequence[Ridge]) -> DataFrame:
        ordinary_df = self._over_blocks(
            partial(squared_errors, ridges=ridges), ERROR_SCHEMA, movies, "held_out"
        )
        if self._hot is None:
            return ordinary_df
        lookups = Lookup.of(
            self._hot_users(movies, ridges), "user_id"
        ), Lookup.of_stored(movies, "movie_id")
        model = FactorModel(None, sum(ridge.size for ridge in ridges), *lookups)
        residuals = (
            F.col("total") / F.col("n") - dot_product(ridge.start, ridge.size)
            for ridge in ridges
        )
        error_sums = F.array(
            *(F.col("spread") + F.col("n") * residual**2 for residual in residuals)
        )
        return ordinary_df.union(
            model.with_factors(self._hot_held_out, "inner").select("n", error_sums)
        )

    def _hot_users(self, movies: DataFrame, ridges: Sequence[Ridge]) -> DataFrame:
        return solve_factors(
            self._hot, "user_id", Lookup.of_stored(movies, "movie_id"), ridges
        )

    def _over_blocks(
        self, work: Work, schema: str, movies: DataFrame, *extra_cols: str
    ) -> DataFrame:
        block_factors_df = self._routes.join(
            movies.select("movie_id", "factors"), "movie_id"
        )
        block_factors_df = block_factors_df.repartition(self._n_tasks, "wanted_by")
        grouped_blocks = self._blocks.select(
            "first_user", "block", *extra_cols
        ).groupBy("first_user")
        cogrouped = grouped_blocks.cogroup(block_factors_df.groupBy("wanted_by"))
        return cogrouped.applyInArrow(
            lambda blocks, factors: with_own_movies(blocks, factors, work), schema
        )
