"""Check that skew-aware joins and aggregations match plain Spark results and spread hot keys across partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starcast.operators.gathered import SkewPartitionedRows
from starcast.operators.lookup import Lookup
from starcast.operators.skew import HotKeys, salted_join
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    largest_partition_share,
    get_query_plan,
    session_settings,
)

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which key 7 and the null key each account for a third of the rows."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") % 500)
    return spark.range(30_000, numPartitions=8).withColumn("key", key)


@pytest.fixture
def values(table):
    return table(
        [(key, f"value {key}") for key in (None, *range(1, 400, 2))],
        "key bigint, value string",
    )


def test_hot_keys_include_null(rows):
    hot_keys = HotKeys.probe(rows, "key")
    assert hot_keys.n_rows == pytest.approx(30_000, rel=0.25)
    assert_same_rows(
        hot_keys.split(rows, "key")[1].select("key").distinct(), [(7,), (None,)]
    )
    assert HotKeys.probe(rows, "id").table is None
    assert HotKeys.probe(rows.limit(0), "key") == HotKeys(0, None)


def test_hot_key_probe_is_deterministic(rows):
    assert len({HotKeys.probe(rows, "key").n_rows for _ in range(4)}) == 1


def test_splits_any_number_of_hot_keys(spark):
    counts = spark.range(30_000).select(
        "id", F.when(F.col("id") < 12_000, 10**7).otherwise(3).alias("n")
    )
    hot_keys = HotKeys.of_counts(counts, "id", "n")
    assert [df.count() for df in hot_keys.split(counts, "id")] == [18_000, 12_000]
    skewed_df = spark.range(6_400, numPartitions=64).select(
        (F.col("id") % 2 * 11_999).alias("id")
    )
    with session_settings(spark, {**NO_BROADCAST, **NO_COALESCING}):
        joined = Lookup.of(counts, "id").join_to(skewed_df, hot_keys=hot_keys)
        assert_same_rows(joined, skewed_df.join(counts, "id"))
        assert largest_partition_share(joined) < 0.25


def test_salted_join_matches_plain_join_without_skew(spark, rows, values):
    with session_settings(spark, {**NO_BROADCAST, **NO_COALESCING}):
        joined = salted_join(rows, values, "key", F.col("id") % 100)
        assert_same_rows(joined, rows.join(values, "key"))
        assert largest_partition_share(joined) < 0.2


@pytest.mark.parametrize("null_matches", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(rows, values, each_join_route, how, null_matches):
    right_df = values.withColumnRenamed("key", "other")
    condition = (
        F.col("key").eqNullSafe(F.col("other"))
        if null_matches
        else F.col("key") == F.col("other")
    )
    expected = rows.join(right_df, condition, how).drop("other")
    assert_same_rows(
        Lookup.of(values, "key").join_to(rows, how, null_matches=null_matches), expected
    )


def test_lookup_is_broadcast_only_within_threshold(spark, rows, values):
    lookup = Lookup.of(values.withColumn("value", F.repeat("value", 1000)), "key")
    assert lookup.n_bytes == lookup.select(F.upper("value")).n_bytes > 1_500_000
    assert lookup.select().n_bytes < 5_000
    uniform_df = rows.select(F.col("id").alias("key"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2MB"}):
        assert "strategy=broadcast" in get_query_plan(
            lookup.join_to(uniform_df), "extended"
        )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert "strategy=broadcast" not in get_query_plan(
            lookup.join_to(uniform_df), "extended"
        )


def test_shuffled_lookup_avoids_skew_from_hot_keys_and_duplicate_rows(
    spark, rows, values
):
    duplicates_df = rows.repartition(64, "id").select("key")
    with session_settings(spark, {**NO_BROADCAST, **NO_COALESCING}):
        assert (
            largest_partition_share(duplicates_df.join(values, "key", "left")) > 1 / 3
        )
        assert (
            largest_partition_share(Lookup.of(values, "key").join_to(duplicates_df))
            < 0.2
        )


def test_lookup_avoids_skew_when_hot_key_rows_are_large(spark, rows):
    lookup_df = spark.range(70).select(
        F.lit(7).cast("bigint").alias("key"), F.col("id").alias("part")
    )
    lookup = Lookup.of(
        lookup_df.withColumn("value", F.repeat(F.lit("x"), 1 << 20)), "key"
    )
    assert lookup.n_bytes > 70 << 20
    with session_settings(spark, {**NO_BROADCAST, **NO_COALESCING}):
        joined = lookup.join_to(
            rows.repartition(64, "id"), "inner", F.col("id") % 70 == F.col("part")
        ).drop("value")
        assert_same_rows(
            joined, rows.where("key = 7").withColumn("part", F.col("id") % 70)
        )
        assert largest_partition_share(joined) < 0.3


def test_lookup_with_known_hot_keys_scans_input_once(spark, rows, values):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    hot_keys = HotKeys.of_counts(rows.groupBy("key").count(), "key", "count")
    with session_settings(spark, NO_BROADCAST):
        joined = Lookup.of(values, "key").join_to(
            rows.mapInArrow(count_rows, rows.schema), hot_keys=hot_keys
        )
        assert len(joined.toArrow()) == rows_read.value == 30_000


def test_with_totals_matches_window_aggregate_without_skew(spark, rows):
    rows = rows.fillna(-1)
    with session_settings(spark, NO_COALESCING):
        with_totals = SkewPartitionedRows(rows, "key").with_totals(total=F.sum("id"))
        assert_same_rows(
            with_totals,
            rows.withColumn("total", F.sum("id").over(Window.partitionBy("key"))),
        )
        assert largest_partition_share(with_totals) < 0.15


def test_join_to_summary_matches_plain_join_without_skew(spark, rows):
    def summarize(df):
        return (
            df.where("id % 11 = 0 AND id < 9000")
            .groupBy("key")
            .agg(F.sum("id").alias("total"))
        )

    rows = rows.fillna(-1).select("key", "id")
    with session_settings(spark, NO_COALESCING):
        joined = SkewPartitionedRows(rows, "key").join_to_summary(
            lambda df: df.where("id > 5"), summarize, "left"
        )
        assert_same_rows(
            joined, rows.where("id > 5").join(summarize(rows), "key", "left")
        )
        assert largest_partition_share(joined) < 0.15
