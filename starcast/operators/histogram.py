"""Equal-width histograms."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.storage import checkpoint

# Bin width used when all values are equal, and the fraction of a bin by which a value may exceed its upper edge.
_CONSTANT_WIDTH = 0.1
_EDGE_TOLERANCE = 1e-8

# Relative tolerance for floating-point differences between sums of the same numbers.
_SUMMATION_ERROR = 1e-10


def histogram(
    df: DataFrame,
    value: Column,
    bins: int,
    weight: str | None = None,
    summed: Column | None = None,
) -> DataFrame:
    """Count finite values in right-closed bins and return ``(bin, lo, hi, n)``, including empty bins.

    The value range spans ``bins - 1`` bin widths, and bins are centred on multiples of the width. Each row counts once,
    or ``weight`` times. The result is empty if there are no finite values. Pass ``log10`` of a column for log bins.
    Values derived from a ``summed`` quantity are treated as equal if their range is within its floating-point error.
    """
    if bins < 2:
        raise ValueError(f"a histogram needs at least 2 bins, not {bins}")
    magnitude = F.lit(0.0) if summed is None else F.abs(summed)
    counts = checkpoint(
        df.select(
            value.cast("double"), F.col(weight) if weight else F.lit(1), magnitude
        )
        .toDF("x", "n", "size")
        .where(F.abs("x") < math.inf)
        .groupBy("x")
        .agg(F.sum("n").alias("n"), F.max("size").alias("size"))
    )
    min_value, max_value, tolerance = counts.agg(
        F.min("x"), F.max("x"), F.max("size") * _SUMMATION_ERROR
    ).first()
    if min_value is None:
        bins = 0
        min_value = 0.0
        max_value = 0.0
        tolerance = 0.0
    width = (max_value - min_value) / (bins - 1)
    if max_value - min_value <= tolerance:
        width = _CONSTANT_WIDTH
        counts = counts.withColumn("x", F.lit(min_value))
    origin = width / 2 + math.floor((min_value - width / 2) / width) * width

    bin_index = F.greatest(
        F.lit(0), F.ceil((F.col("x") - origin) / width - _EDGE_TOLERANCE) - 1
    )
    all_bins = df.sparkSession.range(bins, numPartitions=1).select(
        F.col("id").alias("bin"), F.lit(0).alias("n")
    )
    binned = (
        counts.select(bin_index.alias("bin"), "n")
        .unionByName(all_bins)
        .groupBy("bin")
        .agg(F.sum("n").alias("n"))
    )
    lo = origin + F.col("bin") * width
    return binned.select(
        F.col("bin").cast("int"), lo.alias("lo"), (lo + width).alias("hi"), "n"
    )
