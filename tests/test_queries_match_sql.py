"""Check that each query with reference SQL matches it on generated, edge-case and empty tables."""

from __future__ import annotations

import sys

import pytest

from starcast.cli import all_queries
from starcast.queries import catalogue, quality
from tests import made_up
from tests.support import NO_BROADCAST, assert_matches_sql, session_settings


def _get_reference_sql(query) -> str | None:
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)


parametrize_queries = pytest.mark.parametrize(
    "query",
    [
        pytest.param(query, id=name)
        for name, query in all_queries().items()
        if _get_reference_sql(query)
    ],
)


@parametrize_queries
def test_matches_sql_on_generated_tables(spark, generated_dir, query):
    assert_matches_sql(
        query(spark, generated_dir), _get_reference_sql(query), generated_dir
    )


@parametrize_queries
def test_matches_sql_on_skewed_edge_case_tables_without_broadcast(
    spark, odd_dir, query
):
    with session_settings(spark, NO_BROADCAST):
        assert_matches_sql(query(spark, odd_dir), _get_reference_sql(query), odd_dir)


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), _get_reference_sql(query), empty_dir)


def test_negative_zero_counts_as_zero_rating(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path, {"ratings": [(1, 1, -0.0, 0), (1, 2, 2.0, 0)]}
    )
    assert_matches_sql(
        quality.count_zero_ratings(spark, data_dir),
        quality.COUNT_ZERO_RATINGS_SQL,
        data_dir,
    )


def test_genre_year_summary_handles_more_than_64_genres(spark, tmp_path):
    movies = [
        (movie, None, "|".join(f"genre {movie * step % 200}" for step in range(9)))
        for movie in range(55)
    ]
    data_dir = made_up.write_tables(
        tmp_path, {"ratings": made_up.make_edge_case_ratings(1000, 1), "movies": movies}
    )
    assert_matches_sql(
        catalogue.genre_year_summary(spark, data_dir),
        catalogue.GENRE_YEAR_SUMMARY_SQL,
        data_dir,
    )
