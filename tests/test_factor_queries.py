"""Tests for the held-out accuracy of the built-in factor queries with default settings."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from starcast.models.evaluation import score
from starcast.queries import feed
from tests.made_up import (
    INF,
    NAN,
    make_edge_case_ratings,
    make_edge_case_tables,
    make_latent_factor_ratings,
    write_tables,
)
from tests.support import collect_factors, usable

UNUSABLE_ROWS = [
    (None, 0, 3.0, 0),
    (0, None, 3.0, 0),
    (0, 0, NAN, 0),
    (0, 0, INF, None),
]
EVENTS = [
    (event_id, *row, 0)
    for event_id, row in enumerate(make_latent_factor_ratings(3000, 4) + UNUSABLE_ROWS)
]
TABLES = {
    "ratings": [
        row for row in make_latent_factor_ratings(9000, 1) if row[0] < 270 << 32
    ]
    + UNUSABLE_ROWS,
    "test_ratings": make_latent_factor_ratings(800, 2) + UNUSABLE_ROWS,
    "validation_ratings": make_latent_factor_ratings(900, 3) + UNUSABLE_ROWS,
    "rating_feed": EVENTS + EVENTS[:500],
    "later_ratings": make_latent_factor_ratings(700, 5)
    + UNUSABLE_ROWS
    + [(-1, 0, 3.0, 0)],
    "score_requests": [
        (request_id, *row[:2])
        for request_id, row in enumerate(
            make_latent_factor_ratings(300, 6) * 2 + UNUSABLE_ROWS
        )
    ],
}
RATING_STDDEV = np.std([row[2] for row in usable(TABLES["ratings"])])


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tastes"), TABLES)


def collect_user_and_movie_factors(factors_df) -> tuple[dict, dict]:
    return tuple(
        collect_factors(factors_df.where(F.col("side") == side).drop("side"))
        for side in ("user", "movie")
    )


def compute_count_and_rmse(
    table_name: str, users: dict, movies: dict
) -> tuple[int, float]:
    """Return the count and RMSE of a table's valid rows whose user and movie both have factors."""
    rows = [
        row
        for row in usable(TABLES[table_name])
        if row[0] in users and row[1] in movies
    ]
    return len(rows), math.sqrt(
        np.mean([(row[2] - users[row[0]] @ movies[row[1]]) ** 2 for row in rows])
    )


def test_streaming_updates_produce_accurate_factors_for_all_users(spark, data_dir):
    n_scored, rmse = compute_count_and_rmse(
        "test_ratings",
        *collect_user_and_movie_factors(feed.stream_factor_updates(spark, data_dir)),
    )
    assert (
        n_scored == len(usable(TABLES["test_ratings"])) and rmse < 0.5 * RATING_STDDEV
    )
