"""Column expressions for validating ratings and training rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Expected rating values: 0.5 to 5 stars in half-star steps.
RATING_SCALE = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)


def has_finite_rating() -> Column:
    """Return whether ``rating`` is a finite number. The result is never null."""
    return F.col("rating").isNotNull() & (F.abs("rating") < float("inf"))


def finite_rating() -> Column:
    """Return ``rating`` with non-finite values replaced by null, so that aggregates skip them."""
    return F.when(has_finite_rating(), F.col("rating"))


def is_on_scale() -> Column:
    """Return whether ``rating`` is in ``RATING_SCALE``, or null if ``rating`` is null."""
    return F.col("rating").isin(*RATING_SCALE)


def is_usable() -> Column:
    """Return whether a row has non-null user and movie ids and a finite rating. The result is never null."""
    return (
        F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & has_finite_rating()
    )
