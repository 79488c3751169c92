"""Local quadratic regression (LOESS; Cleveland and Devlin, 1988) of aggregated series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The fraction of a series' points used in each local fit, and the number of grid points to evaluate.
SPAN = 0.75
GRID_SIZE = 80


def local_quadratic_trend(
    points_df: DataFrame,
    x: str,
    y: str,
    by: Sequence[str] = (),
    min_points: int = 1,
    span: float = SPAN,
    grid_size: int = GRID_SIZE,
) -> DataFrame:
    """Smooth each series on an evenly spaced grid and return ``(*by, grid_no, x, trend)``.

    A series has one point per value of ``x`` on a bounded axis, such as years. Series with fewer than ``min_points``
    points are dropped, and ``trend`` is null where fewer than three points have a positive weight.
    """
    grid_keys = [*by, "grid_no", "x"]
    neighbours_df = _weighted_neighbours(
        points_df, x, y, by, min_points, span, grid_size
    )
    w = F.col("w")
    t = F.col("t")
    y_centred = F.col("y_rest")
    quadratic = F.col("square")

    def weighted_sum(term: Column) -> Column:
        return F.sum(w * term).over(Window.partitionBy(*grid_keys))

    def weighted_mean(term: Column) -> Column:
        return F.try_divide(weighted_sum(term), weighted_sum(F.lit(1.0)))

    # Project onto an orthogonalized basis of constant, linear and quadratic terms. Unlike the normal equations, this
    # is numerically stable far from the data points, such as between an outlier year and the rest of the series.
    centred_df = neighbours_df.withColumns(
        {"x_mean": weighted_mean(F.col("px")), "y_mean": weighted_mean(F.col("py"))}
    ).withColumns(
        {"t": F.col("px") - F.col("x_mean"), "y_rest": F.col("py") - F.col("y_mean")}
    )
    linear_fit_df = centred_df.withColumns(
        {
            "slope": F.try_divide(weighted_sum(t * y_centred), weighted_sum(t * t)),
            "lean": F.try_divide(weighted_sum(t * t * t), weighted_sum(t * t)),
            "spread": weighted_mean(t * t),
        }
    )

    def quadratic_basis(offset: Column) -> Column:
        return offset * (offset - F.col("lean")) - F.col("spread")

    fitted_df = (
        linear_fit_df.withColumn("square", quadratic_basis(t))
        .groupBy(*grid_keys, "x_mean", "y_mean", "slope", "lean", "spread")
        .agg(
            F.try_divide(
                F.sum(w * quadratic * (y_centred - F.col("slope") * t)),
                F.sum(w * quadratic * quadratic),
            ).alias("bend"),
            F.count_if(w > 0).alias("n_weighted"),
        )
    )
    x_centred = F.col("x") - F.col("x_mean")
    trend = (
        F.col("y_mean")
        + F.col("slope") * x_centred
        + F.col("bend") * quadratic_basis(x_centred)
    )
    return fitted_df.select(
        *grid_keys, F.when(F.col("n_weighted") >= 3, trend).alias("trend")
    )


def _weighted_neighbours(
    points_df: DataFrame,
    x: str,
    y: str,
    by: Sequence[str],
    min_points: int,
    span: float,
    grid_size: int,
) -> DataFrame:
    """Return the nearest neighbours ``(px, py)`` of each grid point ``x``, with their tricube weights ``w``."""
    point = F.struct(
        F.col(x).cast("double").alias("px"), F.col(y).cast("double").alias("py")
    )
    series_df = (
        points_df.dropna(subset=[x, y])
        .groupBy(*by)
        .agg(
            F.collect_list(point).alias("points"),
            F.min(point.px).alias("first"),
            F.max(point.px).alias("last"),
        )
        .where(F.size("points") >= max(min_points, 1))
    )
    grid_df = series_df.withColumn(
        "grid_no", F.explode(F.sequence(F.lit(0), F.lit(grid_size - 1)))
    ).withColumn(
        "x",
        F.col("first")
        + (F.col("last") - F.col("first")) * F.col("grid_no") / (grid_size - 1),
    )

    def with_distance(p: Column) -> Column:
        return F.struct(
            F.abs(p.px - F.col("x")).alias("d"), p.px.alias("px"), p.py.alias("py")
        )

    sorted_points = F.sort_array(F.transform("points", with_distance))
    n_neighbours = F.greatest(F.floor(F.size("points") * span), F.lit(1)).cast("int")
    nearest_df = grid_df.select(
        *by,
        "grid_no",
        "x",
        F.slice(sorted_points, F.lit(1), n_neighbours).alias("nearest"),
    )
    exploded_df = nearest_df.withColumn("h", F.element_at("nearest", -1).d).select(
        *by, "grid_no", "x", "h", F.inline("nearest")
    )
    distance, bandwidth = F.col("d"), F.col("h")
    return exploded_df.withColumn(
        "w",
        F.when(distance < bandwidth, (1 - (distance / bandwidth) ** 3) ** 3).otherwise(
            0.0
        ),
    )
