"""Tests for ranking, order statistics and top-N selection."""

from __future__ import annotations

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from starcast.operators.frames import split_by_condition
from starcast.operators.ordering import (
    OrderStatistics,
    mark_best,
    with_row_number,
    top_with_ties,
    with_running_total,
)
from starcast.queries.catalogue import titles_by_count
from tests.made_up import NAN
from tests.support import (
    assert_same_rows,
    largest_partition_share,
    collect_rows,
    session_settings,
)


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_rows_are_numbered_across_partitions(spark):
    numbered_df = with_row_number(spark.range(150_000), [F.desc("id")])
    assert numbered_df.where(F.col("place") != 150_000 - F.col("id")).count() == 0
    assert numbered_df.count() == 150_000
    assert largest_partition_share(numbered_df) < 0.6


def test_running_total_matches_cumulative_sum_of_weights(table):
    rows = [(key, key % 7) for key in range(500)]
    totals_df, grand_total = with_running_total(
        table(rows, "key int, weight int"), ["key"], F.col("weight"), "total"
    )
    expected = list(accumulate(weight for _, weight in rows))
    assert_same_rows(totals_df.select("key", "total"), enumerate(expected))
    assert grand_total == expected[-1]


@pytest.mark.parametrize("n_values", [5, 100_000])
def test_order_statistics_match_full_sort(table, n_values):
    rng = random.Random(1)
    values = sorted(rng.randrange(n_values) for _ in range(60_000))
    statistics = OrderStatistics(table([(value,) for value in values], "value int"))
    rows_by_position = statistics.at([1, 777, 30_000, 60_000])
    assert statistics.n_rows == len(values)
    assert {position: row.value for position, row in rows_by_position.items()} == {
        position: values[position - 1] for position in rows_by_position
    }
    assert all(
        row.last_position == sum(value <= row.value for value in values)
        for row in rows_by_position.values()
    )
    assert len(rows_by_position) == 4


@pytest.mark.parametrize("by", [[], ["group"]])
def test_top_n_includes_ties_at_cutoff(table, by):
    counts_df = table(
        [(0, "a", 5), (0, "b", 3), (0, "c", 3), (0, "d", 1)],
        "group int, name string, n bigint",
    )
    assert_same_rows(
        top_with_ties(counts_df, "n", 2, by).select("name", "place"),
        [("a", 1), ("b", 2), ("c", 2)],
    )
    assert_same_rows(
        top_with_ties(counts_df, "n", 9, by).select("place"), [(1,), (2,), (2,), (4,)]
    )


def test_mark_best_breaks_ties_by_smallest_parameter_and_ignores_missing_scores(table):
    results_df = table(
        [(0, None), (1, NAN), (2, 1.0 + 1e-15), (3, 1.0), (4, 2.0)],
        "lam int, rmse double",
    )
    assert collect_rows(
        mark_best(results_df, "lam", "rmse").where("is_best").select("lam")
    ) == [(2,)]
    assert (
        mark_best(results_df.where("lam < 2"), "lam", "rmse").where("is_best").count()
        == 0
    )


def test_titles_by_count_returns_rows_in_rank_order(spark, odd_dir):
    ranks = [row.place for row in titles_by_count(spark, odd_dir).collect()]
    assert ranks == list(range(1, len(ranks) + 1))


def test_split_by_condition_keeps_rows_with_null_condition(table):
    matched_df, unmatched_df = split_by_condition(
        table([(1,), (2,), (None,)], "x int"), F.col("x") > 1
    )
    assert_same_rows(matched_df, [(2,)])
    assert_same_rows(unmatched_df, [(1,), (None,)])
