"""Tests for the matrix factorization model, covering NumPy reference solutions and held-out error."""

from __future__ import annotations

import math
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starcast.factors import matching
from starcast.factors import training as learning
from starcast.factors.training import (
    FactorSettings,
    fit_factors,
    fit_new_users,
    fit_stacked_models,
)
from starcast.models.effects import TrainingSet
from starcast.models.evaluation import score, scored_rows
from starcast.operators.frames import create_small_df
from starcast.sources.tables import RATING_SCHEMA
from tests.made_up import NAN, make_edge_case_ratings, make_latent_factor_ratings
from tests.support import (
    assert_same_rows,
    collect_factors,
    get_query_plan,
    collect_rows,
    session_settings,
    solve_ridge_per_id,
    usable,
)

EDGE_CASE_ROWS = make_edge_case_ratings(3000, 1)
SMALL_MODEL_SETTINGS = FactorSettings(n_factors=4)


@pytest.fixture(scope="module")
def training(spark):
    return TrainingSet(create_small_df(spark, EDGE_CASE_ROWS, RATING_SCHEMA))


@pytest.fixture(scope="module")
def model(training):
    return fit_factors(training, SMALL_MODEL_SETTINGS, passes=2)


def test_als_iteration_matches_exact_ridge_solution(training, model):
    ridge_params = (
        SMALL_MODEL_SETTINGS.penalty,
        SMALL_MODEL_SETTINGS.prior,
        math.sqrt(training.mu),
    )
    previous_user_factors = collect_factors(
        fit_factors(training, SMALL_MODEL_SETTINGS, passes=1).users.table
    )
    by_movie = [
        (movie, user, rating) for user, movie, rating, _ in usable(EDGE_CASE_ROWS)
    ]
    by_user = [row[:3] for row in usable(EDGE_CASE_ROWS)]
    assert_same_rows(
        model.movies.table,
        solve_ridge_per_id(by_movie, previous_user_factors, *ridge_params),
        1e-5,
    )
    assert_same_rows(
        model.users.table,
        solve_ridge_per_id(by_user, collect_factors(model.movies.table), *ridge_params),
        1e-5,
    )


def test_join_fallback_for_large_catalogue_produces_same_model(
    training, model, each_join_route
):
    join_based_model = fit_factors(
        training, SMALL_MODEL_SETTINGS, passes=2, max_matrix_bytes=0
    )
    assert_same_rows(join_based_model.factors_by_side(), model.factors_by_side(), 1e-5)


def test_model_is_invariant_to_row_order_block_size_and_batch_size(
    spark, table, model, monkeypatch
):
    monkeypatch.setattr(learning, "_BLOCK_PAIRS", 50)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        refitted_model = fit_factors(
            TrainingSet(table(EDGE_CASE_ROWS[::-1]).repartition(3)),
            SMALL_MODEL_SETTINGS,
            passes=2,
        )
    assert_same_rows(refitted_model.factors_by_side(), model.factors_by_side(), 1e-5)


def test_stacked_models_match_separately_trained_models(training, model):
    stacked_model = fit_stacked_models(
        training, [FactorSettings(3, 0.2), SMALL_MODEL_SETTINGS], stops=[1, 2]
    )
    last_submodel_factors = stacked_model.factors_by_side().withColumn(
        "factors", F.slice("factors", 11, 4)
    )
    assert stacked_model.n_factors == 14
    assert_same_rows(last_submodel_factors, model.factors_by_side(), 1e-5)


@pytest.mark.parametrize("max_matrix_bytes", [1 << 20, 2000])
def test_recommend_returns_top_k_unrated_movies(table, model, max_matrix_bytes):
    users = collect_factors(model.users.table)
    movies = collect_factors(model.movies.table)
    rated = {row[:2] for row in usable(EDGE_CASE_ROWS)} | {
        (1, movie) for movie in movies
    }
    rated |= {(2, movie) for movie in sorted(movies)[3:]} | {(2, 123_456)}
    recs_by_user = defaultdict(list)
    rated_df = table(rated, "user_id bigint, movie_id bigint")
    recs_df = matching.recommend(model, rated_df, max_matrix_bytes=max_matrix_bytes)
    for user, rank, movie, prediction in sorted(collect_rows(recs_df)):
        assert rank == len(recs_by_user[user]) + 1 and (user, movie) not in rated
        assert prediction == pytest.approx(users[user] @ movies[movie], abs=1e-5)
        recs_by_user[user].append((movie, prediction))
    for user, user_vector in users.items():
        expected_scores = sorted(
            (
                user_vector @ movie_vector
                for movie, movie_vector in movies.items()
                if (user, movie) not in rated
            ),
            reverse=True,
        )
        assert list(dict(recs_by_user[user]).values()) == pytest.approx(
            expected_scores[:10], abs=1e-5
        )
    assert not recs_by_user[1] and len(recs_by_user[2]) <= 3


def test_new_users_are_fitted_against_fixed_movie_factors(table, model):
    eligible_rows = [(-100, 3, 5.0), (-100, 3, 4.0), (-100, 5, 1.0), (2**40, 5, 2.5)]
    ignored_rows = [
        (7, 3, 1.0),
        (-100, 123_456, 1.0),
        (-101, 123_456, 1.0),
        (None, 3, 1.0),
        (-100, 5, NAN),
    ]
    new_users = fit_new_users(
        model,
        table(
            eligible_rows + ignored_rows,
            "user_id bigint, movie_id bigint, rating double",
        ),
    )
    assert_same_rows(
        new_users,
        solve_ridge_per_id(
            eligible_rows, collect_factors(model.movies.table), penalty=0.1
        ),
        1e-5,
    )


@pytest.mark.parametrize("absurd", [999.0, 1e9, -1e9, 1e15, 1e25, -1e100])
def test_factors_stay_finite_with_outlier_ratings(table, absurd):
    model = fit_factors(
        TrainingSet(table([*EDGE_CASE_ROWS, (1, 5, absurd, 0), (-77, -77, absurd, 0)])),
        passes=5,
    )
    assert np.isfinite(
        [factors for *_, factors in collect_rows(model.factors_by_side())]
    ).all()


def test_raises_when_rating_causes_double_overflow(table):
    with pytest.raises(OverflowError):
        fit_factors(TrainingSet(table([*EDGE_CASE_ROWS, (1, 5, 1e300, 0)])), passes=1)


def test_settings_are_validated():
    with pytest.raises(ValueError, match="positive penalty"):
        FactorSettings(penalty=0, prior=0)


@pytest.mark.parametrize("max_matrix_bytes", [1 << 20, 0])
def test_blockwise_rmse_matches_materialized_models(table, max_matrix_bytes):
    hot_user_rows = [(9, i % 40, 1.0 + i % 3, 0) for i in range(2000)]
    unseen_rows = [
        (-5, 3, 2.0, 0),
        (7, 123_456, 1.0, 0),
        (7, -123_456, 1.0, 0),
        (9, 123_456, 1.0, 0),
    ]
    training = TrainingSet(table(EDGE_CASE_ROWS + hot_user_rows))
    held_out = table(make_edge_case_ratings(900, 2) + hot_user_rows[:200] + unseen_rows)
    param_grid = [FactorSettings(3, 0.2), SMALL_MODEL_SETTINGS]
    expected = (
        fit_stacked_models(training, param_grid, [2])
        .score_parts(held_out, [3, 4])
        .select("part", "rmse")
    )
    rmses = learning.compute_held_out_rmse(
        training, held_out, param_grid, 2, max_matrix_bytes=max_matrix_bytes
    )
    assert_same_rows(enumerate(rmses), expected, 1e-6)


def test_rows_are_not_reshuffled_after_joining_user_factors(spark, table, model):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert "hashpartitioning(movie_id" not in get_query_plan(
            model.scored_rows(table(EDGE_CASE_ROWS))
        )


def test_partition_sizes_are_bounded_by_block_size(table, monkeypatch):
    def record_partition_sizes(pairs, block_pairs):
        partition_sizes.extend(
            n for _, n in collect_rows(pairs.groupBy(F.spark_partition_id()).count())
        )
        return original_blocks_of(pairs, block_pairs)

    partition_sizes = []
    original_blocks_of = learning._blocks_of
    training = TrainingSet(
        table([(i // 3, i % 50, 1.0 + i % 5, 0) for i in range(6000)])
    )
    baseline_model = fit_factors(training, SMALL_MODEL_SETTINGS, passes=1)
    monkeypatch.setattr(learning, "_BLOCK_PAIRS", 250)
    monkeypatch.setattr(learning, "_blocks_of", record_partition_sizes)
    assert_same_rows(
        fit_factors(training, SMALL_MODEL_SETTINGS, passes=1).factors_by_side(),
        baseline_model.factors_by_side(),
        1e-5,
    )
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 1.5 * 250
