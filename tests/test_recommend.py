"""Check that effects-model recommendations are exact for users who have rated most or all of the catalogue."""

from __future__ import annotations

import pytest

from starcast.models import recommend as lists
from starcast.models.effects import TrainingSet
from starcast.queries.recommendations import recommend_top_n
from tests.support import assert_same_rows, collect_rows

N_MOVIES = 700


@pytest.mark.parametrize("later_pages", [150, 65_536])
def test_recommendations_match_brute_force_search(table, monkeypatch, later_pages):
    monkeypatch.setattr(lists, "_LATER_PAGES", later_pages)
    rated_by_user = {
        1: range(N_MOVIES),
        2: range(N_MOVIES - 3),
        3: [movie for movie in range(N_MOVIES) if movie % 60],
        4: range(250),
        5: [0, 0, 2],
    }
    rows = [
        (user, movie, 5 - movie // 70 / 2, None)
        for user, movies in rated_by_user.items()
        for movie in movies
    ]
    training = TrainingSet(table(rows))
    model = training.fit_effects()
    b_i = dict(collect_rows(model.movies.table.drop("n_i")))
    b_u = dict(collect_rows(model.users.table.drop("n_u")))
    ranking = sorted(b_i, key=lambda movie: (-round(b_i[movie], 9), movie))
    expected = [
        (user, rank, movie, model.mu + b_i[movie] + b_u[user])
        for user, movies in rated_by_user.items()
        for rank, movie in enumerate(
            [movie for movie in ranking if movie not in movies][:10], start=1
        )
    ]
    assert len(expected) == 33
    assert_same_rows(lists.recommend(model, training.rows), expected)


def test_rerun_overwrites_stored_recommendations(spark, generated_dir, odd_dir, output):
    recommend_top_n(spark, generated_dir, output.path)
    recommend_top_n(spark, odd_dir, output.path)
    assert_same_rows(output.read("recommendations"), recommend_top_n(spark, odd_dir))
