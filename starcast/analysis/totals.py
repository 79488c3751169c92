"""Additive rating aggregates (counts and sums) that let many statistics share a single scan of the ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.ratings import finite_rating


def rating_totals(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the row count (``n``) and the count (``n_rated``) and sum (``total``) of finite ratings per group."""
    return ratings.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.count(finite_rating()).alias("n_rated"),
        F.sum(finite_rating()).alias("total"),
    )


def roll_up_totals(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll up :func:`rating_totals` to a coarser grain, returning the row count ``n`` and ``mean_rating``."""
    return totals.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.try_divide(F.sum("total"), F.sum("n_rated")).alias("mean_rating"),
    )
