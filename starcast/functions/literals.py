"""Typed literal columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_lit(value: float | None) -> Column:
    """Return a ``double`` literal, even if the value is an integer or None."""
    return F.lit(value).cast("double")


def bigint_lit(value: int | None) -> Column:
    """Return a ``bigint`` literal, even if the value fits in 32 bits or is None."""
    return F.lit(value).cast("bigint")
