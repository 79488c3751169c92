"""Ranking, running totals and top-k queries that avoid sorting a whole table in a single task."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from starcast.functions.literals import bigint_lit
from starcast.storage import checkpoint

# Scores equal to this many decimals count as tied, so floating-point summation order cannot change the result.
_TIE_DECIMALS = 12

Order = Sequence[Column | str]


def with_running_total(
    df: DataFrame, order: Order, weight: Column, output_col: str
) -> tuple[DataFrame, int]:
    """Add the inclusive running total of an integer ``weight``, and return the result with the grand total.

    Rows are range-partitioned. Each partition is summed independently and offset by the totals of preceding ones.
    """
    range_df = checkpoint(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
    totals = dict(range_df.groupBy("_range").agg(F.sum(weight)).collect())
    offsets = [
        0,
        *accumulate(
            totals.get(partition_id, 0)
            for partition_id in range(max(totals, default=0) + 1)
        ),
    ]
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})[_range]")
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        range_df.withColumn(output_col, offset + F.sum(weight).over(window)).drop(
            "_range"
        ),
        offsets[-1],
    )


def with_row_number(df: DataFrame, order: Order, name: str = "place") -> DataFrame:
    """Add a global 1-based row number in the given order, as a 32-bit integer."""
    numbered_df, n_rows = with_running_total(df, order, F.lit(1), name)
    if n_rows >= 2**31:
        raise OverflowError(f"{n_rows} rows are too many for the 32-bit column {name}")
    return numbered_df.withColumn(name, F.col(name).cast("int"))


class OrderStatistics:
    """Exact lookup of sorted column values by position, for any number of distinct values."""

    def __init__(self, rows: DataFrame, are_counted: bool = False):
        """Set ``are_counted`` if ``rows`` is already distinct and has its counts in a ``copies`` column."""
        counts_df = (
            rows
            if are_counted
            else rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
        )
        order = counts_df.drop("copies").columns
        self._values, self.n_rows = with_running_total(
            counts_df, order, F.col("copies"), "last_position"
        )

    def at(self, positions: Iterable[int]) -> dict[int, Row]:
        """Return the values at the given 1-based positions, each with the ``last_position`` at which it occurs."""
        first = F.col("last_position") - F.col("copies") + 1
        last = F.col("last_position")
        targets = F.array(*(bigint_lit(position) for position in set(positions)))
        matched_df = self._values.withColumn(
            "position", F.explode(F.filter(targets, lambda x: x.between(first, last)))
        )
        return {row.position: row for row in matched_df.collect()}


def top_k_rows(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows in the given order, with their row number in a leading ``place`` column."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(row_number.alias("place"), "*")


def top_with_ties(
    df: DataFrame, metric_col: str, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows per group by descending ``metric_col``, including ties, with the rank in ``place``."""
    if by:
        # Spark limits each task's rows to their local top k before the shuffle for this window.
        rank = F.rank().over(Window.partitionBy(*by).orderBy(F.desc(metric_col)))
        return df.withColumn("place", rank).where(F.col("place") <= k)
    df = checkpoint(df)
    top_values = [
        row[0] for row in df.select(metric_col).orderBy(F.desc(metric_col)).take(k)
    ]
    rank = sum(
        ((F.col(metric_col) < value).cast("int") for value in top_values), F.lit(1)
    )
    return df.withColumn("place", rank).where(F.col("place") <= k)


def argmin_setting(setting_col: str, score_col: str) -> Column:
    """Aggregate to the setting with the lowest score, taking the smallest on ties. Null and NaN scores are ignored."""
    sort_key = F.struct(F.round(score_col, _TIE_DECIMALS), setting_col)
    return F.min_by(
        setting_col,
        F.when(F.col(score_col).isNotNull() & ~F.isnan(score_col), sort_key),
    )


def mark_best(df: DataFrame, setting_col: str, score_col: str) -> DataFrame:
    """Add ``is_best``, which flags the :func:`argmin_setting`, to a table with one row per evaluated setting."""
    agg_df = df.agg(
        F.collect_list(F.struct("*")).alias("_tried"),
        argmin_setting(setting_col, score_col).alias("_best"),
    )
    trials_df = agg_df.select(F.inline(F.array_sort("_tried")), "_best")
    return trials_df.withColumn(
        "is_best", F.col(setting_col).eqNullSafe(F.col("_best"))
    ).drop("_best")
