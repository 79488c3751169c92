"""Approximate quantiles computed with mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The inverse of the relative rank error: a result is off by at most 0.01 percentage points.
_ACCURACY = 10_000


def approximate_quantiles(
    df: DataFrame, value: Column, percentiles: Sequence[int]
) -> DataFrame:
    """Return ``(pct, n, value)`` per percentile, where ``n`` is the exact non-null count, or no rows if it is 0."""
    summary_df = df.agg(
        F.count(value).alias("n"),
        F.percentile_approx(value, [pct / 100 for pct in percentiles], _ACCURACY).alias(
            "values"
        ),
    )
    exploded_df = summary_df.select(
        "n", F.posexplode("values").alias("position", "value")
    )
    return exploded_df.select(
        F.get(F.lit(list(percentiles)), "position").alias("pct"), "n", "value"
    )
