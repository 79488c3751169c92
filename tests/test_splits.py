"""Check that random samples are exact and reproducible, and that splits keep all rows and hold out no unseen IDs."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from starcast.operators import sampling
from starcast.operators.sampling import number_duplicates, stratified_holdout
from starcast.operators.splitting import three_way_split, warm_start_split
from starcast.queries import splits
from tests.made_up import make_edge_case_ratings
from tests.support import (
    assert_stratified_holdout,
    assert_same_rows,
    assert_valid_split,
    assign_quartile_bands,
    is_finite,
    collect_rows,
    usable,
    measure_io_rows,
)


@pytest.mark.parametrize(
    "ratings",
    [
        [4.0],
        [4.0] * 30,
        [1.0, 5.0],
        [1.0, 1.0, 1.0, 2.0, 5.0, 5.0],
        [0.5] * 70 + [3.0] * 30,
        [i * 0.618 % 5 for i in range(2003)],
    ],
    ids=[
        "one row",
        "all equal",
        "two rows",
        "edges between values",
        "mostly lowest",
        "all different",
    ],
)
def test_quartile_bands_and_holdout_fractions_are_exact(table, ratings):
    result = stratified_holdout(
        table([(1, 1, rating, None) for rating in ratings])
    ).collect()
    assert sorted(row.rating for row in result) == sorted(ratings)
    assert [row.band for row in result] == assign_quartile_bands(
        [row.rating for row in result]
    )
    assert_stratified_holdout(
        [row.rating for row in result], [row.held_out for row in result]
    )


def test_holdout_keeps_edge_case_rows_and_ignores_order_and_partitioning(table):
    rows = make_edge_case_ratings(3000, 1)
    result = stratified_holdout(table(rows))
    assert_same_rows(
        result.drop("band", "held_out"), [row for row in rows if is_finite(row[2])]
    )
    assert_same_rows(
        stratified_holdout(
            table(random.Random(1).sample(rows, len(rows))).repartition(5)
        ),
        result,
    )
    assert Counter(collect_rows(stratified_holdout(table(rows), seed=2))) != Counter(
        collect_rows(result)
    )


def test_search_window_is_widened_when_too_narrow(table, monkeypatch):
    ratings = table(make_edge_case_ratings(3000, 1))
    expected = stratified_holdout(ratings)
    monkeypatch.setattr(sampling, "_SEARCH_DEVIATIONS", 0.1)
    assert_same_rows(stratified_holdout(ratings), expected)


def test_duplicate_and_unique_rows_are_sampled_with_equal_probability(spark):
    is_duplicate = F.col("id") % 3 == 0
    ratings = spark.range(60_000).select(
        F.when(is_duplicate, -1).otherwise(F.col("id")).alias("user_id"),
        F.lit(4.0).alias("rating"),
    )
    groups = stratified_holdout(ratings).groupBy(F.floor(F.col("user_id") / 10_000))
    holdout_rates = [
        rate
        for _, rate in collect_rows(groups.agg(F.avg(F.col("held_out").cast("int"))))
    ]
    assert holdout_rates == pytest.approx([0.1] * 7, abs=0.015)


def test_large_duplicate_group_is_numbered_without_gaps(spark):
    numbered = number_duplicates(
        spark.range(50_003).select((F.col("id") < 3).alias("is_rare"))
    )
    summary = numbered.groupBy("is_rare").agg(
        F.count("*"), F.count_distinct("copy_no"), F.max("copy_no")
    )
    assert_same_rows(summary, [(True, 3, 3, 2), (False, 50_000, 50_000, 49_999)])


def test_negative_zero_keeps_sign_regardless_of_duplicate_count(table):
    rows = (
        [(1, 1, -0.0, 0)] * 1500
        + [(1, 1, 0.0, 0)] * 1500
        + [(2, 1, -0.0, 0), (2, 1, 0.0, 0), (2, 2, -1.0, 0)]
    )
    for split_fn in (stratified_holdout, three_way_split):
        result = collect_rows(split_fn(table(rows)))
        assert Counter(repr(row[:4]) for row in result) == Counter(map(repr, rows))


def test_small_and_hot_duplicate_groups_are_numbered_consistently(table):
    rows = make_edge_case_ratings(3000, 1) * 2
    expected = [
        (*row, copy_no)
        for row, count in Counter(rows).items()
        for copy_no in range(count)
    ]
    assert_same_rows(number_duplicates(table(rows)), expected)


def test_duplicate_groups_near_size_threshold_are_numbered_from_single_count(
    spark, table
):
    group_sizes = {
        None: 1001,
        1: 999,
        2: 1000,
        3: 1002,
        **dict.fromkeys(range(4, 100), 1),
    }
    df = table(
        [(key,) for key, size in group_sizes.items() for _ in range(size)], "key int"
    )
    numbered = []
    metrics = measure_io_rows(
        spark, lambda: numbered.extend(collect_rows(number_duplicates(df)))
    )
    assert_same_rows(
        numbered,
        [
            (key, copy_no)
            for key, size in group_sizes.items()
            for copy_no in range(size)
        ],
    )
    assert metrics["fetched"] == metrics["sent"] > 0


def test_custom_holdout_fraction_is_exact_and_validated(table):
    ratings = table([(user, 1, 4.0, None) for user in range(100)])
    assert stratified_holdout(ratings, share=0.07).where("held_out").count() == 7
    with pytest.raises(ValueError, match="between 0 and 1"):
        stratified_holdout(ratings, share=1.5)


def test_warm_start_split_checks_ids_against_original_training_rows_only(table):
    training = table([(1, 10, 4.0, 0), (2, 20, None, 0), (None, None, 3.0, 0)])
    held_out = table(
        [
            (1, 20, 4.0, 1),
            (1, 30, 4.0, 1),
            (2, 30, 4.0, 1),
            (3, 10, 4.0, 1),
            (None, 10, 4.0, 1),
        ]
    )
    split = warm_start_split(training, held_out)
    assert_same_rows(split.where("split = 'test'"), [(1, 20, 4.0, 1, "test", False)])
    assert_same_rows(
        split.where("split = 'train'").groupBy("moved").count(), [(False, 3), (True, 4)]
    )


def test_three_way_split_handles_edge_case_rows(table, each_join_route):
    rows = make_edge_case_ratings(3000, 1)
    split = three_way_split(table(rows))
    assert_same_rows(split.drop("drawn_first", "drawn_second", "split"), usable(rows))
    assert_valid_split(split.collect())
    assert split.where("drawn_first AND split <> 'validation'").count() > 0
    assert_same_rows(three_way_split(table(rows[::-1]).repartition(3)), split)


@pytest.mark.parametrize(
    ("near", "seed", "stays_near"),
    [
        (2, 1, [True, True]),
        (0.5, 1, [False, False]),
        (1.1, 3, [True, False]),
        (1.1, 2, [False, True]),
    ],
)
def test_rare_ids_stay_in_training_regardless_of_sampling_cutoff(
    table, monkeypatch, near, seed, stays_near
):
    draws = []
    original_draw = sampling.StratifiedSampler.draw

    def record_draw(*args):
        draws.append(original_draw(*args))
        return draws[-1]

    monkeypatch.setattr(sampling.StratifiedSampler, "draw", record_draw)
    monkeypatch.setattr(sampling, "_NEAR", Fraction(near))
    rows = make_edge_case_ratings(1000, 1) + [
        (10**6 + n // 2, 10**6 + n % 701, n % 5 + 1.0, None) for n in range(2000)
    ]
    split = three_way_split(table(rows), seed=seed).collect()
    assert [draw.stays_near for draw in draws] == stays_near
    assert_same_rows([row[:4] for row in split], usable(rows))
    assert_valid_split(split)
    assert any(row.drawn_second and row.split == "train" for row in split)


def test_three_way_split_makes_only_three_full_scans(spark, each_join_route):
    n_rows = 200_000
    ratings = spark.range(n_rows).selectExpr(
        "id % 20011 AS user_id", "id % 503 AS movie_id", "id % 5 + 1D AS rating"
    )
    metrics = measure_io_rows(
        spark,
        lambda: three_way_split(ratings).write.mode("overwrite").format("noop").save(),
    )
    assert 3 * n_rows < metrics["read"] < 4.5 * n_rows


def test_three_way_split_handles_hot_keys_and_duplicate_rows(table, each_join_route):
    rows = [
        (n if n % 5 else -1, n // 2 if n % 4 else -1, n % 3 + 1.0, n)
        for n in range(6000)
    ]
    rows += [(7, 7, 4.0, 0)] * 1500
    sampler = sampling.StratifiedSampler(table(rows), sampling.HOLDOUT_SHARE, [1, 2])
    assert {key for key, _ in collect_rows(sampler.hot_keys("user_id").table)} == {
        -1,
        7,
    }
    split = three_way_split(table(rows)).collect()
    assert_same_rows([row[:4] for row in split], rows)
    assert_valid_split(split)


def test_split_queries_handle_generated_and_empty_ratings(
    spark, generated_dir, empty_dir
):
    assert_valid_split(splits.three_way_split(spark, generated_dir).collect())
    assert splits.three_way_split(spark, empty_dir).count() == 0
    assert splits.stratified_holdout(spark, empty_dir).count() == 0
