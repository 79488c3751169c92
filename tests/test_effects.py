"""Tests for the effects models, including an eight-row dataset whose results can be computed by hand."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import pairwise

import pytest

from starcast.models.backtest import yearly_backtest
from starcast.models.effects import EffectsModel, TrainingSet
from starcast.models.evaluation import score, scored_rows, compute_strict_rmse
from starcast.models.joint import fit_joint_effects
from starcast.queries.effects import converged_effects
from tests.made_up import make_edge_case_ratings, write_tables
from tests.support import assert_same_rows, get_query_plan, collect_rows, usable

TRIPLE_SCHEMA = "user_id bigint, movie_id bigint, rating double"
TRAIN = [
    (1, 10, 5.0),
    (1, 20, 3.0),
    (1, 30, 4.0),
    (2, 10, 4.0),
    (2, 20, 2.0),
    (3, 20, 2.5),
    (3, 30, 4.5),
    (3, 40, 3.0),
]
TEST = [(1, 40, 3.5), (2, 30, 3.5), (3, 10, 4.0)]


@pytest.fixture
def training(table):
    return TrainingSet(table(TRAIN, TRIPLE_SCHEMA))


@pytest.fixture
def held_out(table):
    return table(TEST, TRIPLE_SCHEMA)


@pytest.mark.parametrize(
    "lam, movie_effects, user_effects, rmse",
    [
        (0, [1, -1, 3 / 4, -1 / 2], [1 / 4, -1 / 2, 1 / 12], 0.393818),
        (1, [2 / 3, -3 / 4, 1 / 2, -1 / 4], [13 / 48, -11 / 36, 0], 0.148347),
    ],
)
def test_effects_match_hand_computed_values(
    training, held_out, lam, movie_effects, user_effects, rmse
):
    model = training.fit_effects(lam)
    assert model.mu == 3.5
    assert_same_rows(
        model.movies.table.select("movie_id", "b_i"),
        zip((10, 20, 30, 40), map(float, movie_effects)),
    )
    assert_same_rows(
        model.users.table.select("user_id", "b_u"),
        zip((1, 2, 3), map(float, user_effects)),
    )
    assert_same_rows(score(model.predict(held_out)), [(3, rmse)], 1e-6)


def test_higher_penalty_never_increases_movie_effect_magnitude(table):
    training = TrainingSet(table(make_edge_case_ratings(1000, 1)))
    effects_per_penalty = [
        dict(collect_rows(training.fit_movie_effects(lam).movies.table.drop("n_i")))
        for lam in (0, 0.25, 5, 1000)
    ]
    for less_regularized, more_regularized in pairwise(effects_per_penalty):
        assert all(
            abs(more_regularized[movie]) <= abs(effect)
            for movie, effect in less_regularized.items()
        )


def test_backtest_does_not_leak_future_data(table):
    rows = make_edge_case_ratings(2000, 1)
    future_rows = [(user, movie, 0.5, 1_500_000_000) for user, movie, _, _ in rows]
    assert_same_rows(
        yearly_backtest(table(rows + future_rows)).where("year_rated < 2017"),
        yearly_backtest(table(rows)),
    )


def test_unseen_ids_are_predicted_only_with_unseen_as_zero(training, table):
    df = table([(1, 10, 5.0), (9, 10, 4.0), (None, 99, 4.0)], TRIPLE_SCHEMA)
    model = training.fit_effects(0)
    assert_same_rows(compute_strict_rmse(model.predict(df)), [(3, 1, 0.25, None)])
    assert_same_rows(
        model.predict(df, unseen_as_zero=True).select("prediction"),
        [(4.75,), (4.5,), (3.5,)],
    )


def test_save_and_load_preserve_predictions(training, held_out, output):
    for model in (
        training.fit_effects(1),
        training.fit_movie_effects(2),
        training.fit_mean(),
    ):
        model.save(output)
        assert_same_rows(
            EffectsModel.load(output).predict(held_out), model.predict(held_out)
        )


def test_penalties_are_validated(training):
    with pytest.raises(ValueError, match="negative"):
        training.fit_effects(-1)
    with pytest.raises(ValueError, match="positive penalty"):
        fit_joint_effects(training, lam=0)


def test_joint_effects_converge_to_fixed_point(table, each_join_route):
    rows = make_edge_case_ratings(4000, 1)
    model = fit_joint_effects(TrainingSet(table(rows)))
    fitted = {
        (side, entity_id): (n, effect)
        for side, entity_id, n, effect, _ in collect_rows(model.effects_by_side())
    }
    residuals = defaultdict(list)
    for user, movie, rating, _ in usable(rows):
        residuals["user", user].append(rating - model.mu - fitted["movie", movie][1])
        residuals["movie", movie].append(rating - model.mu - fitted["user", user][1])
    assert fitted.keys() == residuals.keys()
    for key, values in residuals.items():
        assert fitted[key] == (
            len(values),
            pytest.approx(sum(values) / (len(values) + 5), abs=5e-4),
        )


def test_hot_user_does_not_inflate_size_estimates_across_iterations(table):
    hot_user_rows = [(9, i % 40, 1.0 + i % 3, 0) for i in range(2000)]
    model = fit_joint_effects(
        TrainingSet(table(make_edge_case_ratings(1000, 1) + hot_user_rows))
    )
    assert re.search(
        r"sizeInBytes=[\d.]+ (B|KiB)", get_query_plan(model.movies.table, "cost")
    )


def test_joint_effects_handle_empty_input(spark, empty_dir):
    assert converged_effects(spark, empty_dir).count() == 0


def test_joint_effects_terminate_at_floating_point_precision_limit(
    spark, table, tmp_path
):
    ratings = [*make_edge_case_ratings(3000, 1), (1, 5, 1e15, 0)]
    effects = converged_effects(spark, write_tables(tmp_path, {"ratings": ratings}))
    assert effects.count() == sum(
        len({row[side] for row in usable(ratings)}) for side in (0, 1)
    )
    with pytest.raises(ArithmeticError, match="too large"):
        fit_joint_effects(
            TrainingSet(table([(1, 1, 1e30, 0), (1, 2, 3.0, 0), (2, 1, 3.0, 0)]))
        )
