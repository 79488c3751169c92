"""Tests that physical plans include the optimizations needed to scale to a large ratings table."""

from __future__ import annotations

import re

from starcast.queries import activity, catalogue, evaluation, preparation, quality
from tests.support import get_query_plan


def get_final_plan(df) -> str:
    df.collect()
    return get_query_plan(df).split("== Initial Plan ==")[0]


def test_ratings_per_movie_prunes_unused_columns(spark, generated_dir):
    assert "ReadSchema: struct<movie_id:bigint>" in get_query_plan(
        activity.ratings_per_movie(spark, generated_dir)
    )


def test_filters_are_pushed_down_to_scan(spark, generated_dir):
    assert "LessThanOrEqual(rating,0.0)" in get_query_plan(
        quality.count_zero_ratings(spark, generated_dir), "formatted"
    )


def test_small_catalogue_is_joined_without_shuffle(spark, generated_dir):
    assert "Exchange hashpartitioning" not in get_final_plan(
        preparation.ratings_by_genre(spark, generated_dir)
    )


def test_ratings_are_aggregated_before_joining_titles(spark, generated_dir):
    plan = get_query_plan(catalogue.mean_by_release_year(spark, generated_dir))
    assert plan.index("Join [movie_id") < plan.index("HashAggregate(keys=[movie_id")


def test_top_n_limit_is_applied_before_shuffle(spark, generated_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_query_plan(catalogue.top_titles_per_genre(spark, generated_dir)),
    )


def test_cross_validation_shares_one_shuffle_across_folds_and_penalties(
    spark, generated_dir
):
    plan = get_final_plan(evaluation.lambda_cross_validation(spark, generated_dir))
    assert (
        len(re.findall(r"- Exchange hashpartitioning\(user_id[^,]*, \d+\)", plan)) == 1
    )
