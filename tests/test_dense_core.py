"""Tests for k-core filtering against a brute-force reference implementation."""

from __future__ import annotations

from collections import Counter

from starcast.operators.interactions import compute_k_core
from starcast.queries import preparation
from starcast.sources.tables import read_table
from tests.made_up import make_edge_case_ratings
from tests.support import assert_same_rows, collect_rows, usable


def brute_force_k_core(rows: list[tuple], min_degree: int) -> list[tuple]:
    edges = {row[:2] for row in usable(rows)}
    while True:
        user_degrees, movie_degrees = Counter(user for user, _ in edges), Counter(
            movie for _, movie in edges
        )
        remaining_edges = {
            (user, movie)
            for user, movie in edges
            if min(user_degrees[user], movie_degrees[movie]) >= min_degree
        }
        if remaining_edges == edges:
            return [("user", *item) for item in user_degrees.items()] + [
                ("movie", *item) for item in movie_degrees.items()
            ]
        edges = remaining_edges


def test_k_core_handles_edge_case_rows_and_high_degree_user(table, each_join_route):
    rows = make_edge_case_ratings(12_000, 1) + [
        (1, movie, 3.0, None) for movie in range(3000)
    ]
    expected = brute_force_k_core(rows, 10)
    assert expected
    assert_same_rows(compute_k_core(table(rows)), expected)


def test_k_core_prunes_entire_dangling_chain(table):
    cycle = [(user, movie, 3.0, None) for user in (0, -1) for movie in (0, -1)]
    chain = [
        (user, movie, 3.0, None) for user in range(1, 13) for movie in (user - 1, user)
    ]
    assert_same_rows(
        compute_k_core(table(cycle + chain), min_partners=2),
        brute_force_k_core(cycle, 2),
    )


def test_k_core_query_on_generated_and_empty_data(spark, generated_dir, empty_dir):
    expected = brute_force_k_core(
        collect_rows(read_table(spark, generated_dir, "ratings")), 10
    )
    assert_same_rows(preparation.dense_core(spark, generated_dir), expected)
    assert preparation.dense_core(spark, empty_dir).count() == 0
