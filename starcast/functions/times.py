"""Convert epoch seconds to dates and years, always in UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
_CALENDAR_RANGE = (-62_135_596_800, 253_402_300_799)


def utc_date(seconds_col: str) -> Column:
    """Return the UTC date, or null outside the years 1 to 9999, which excludes most millisecond timestamps."""
    epoch_days = F.floor(F.col(seconds_col) / SECONDS_PER_DAY).try_cast("int")
    return F.when(
        F.col(seconds_col).between(*_CALENDAR_RANGE), F.date_from_unix_date(epoch_days)
    )


def year_rated(seconds_col: str = "rated_at") -> Column:
    """Return the year of :func:`utc_date`, aliased as ``year_rated``."""
    return F.year(utc_date(seconds_col)).alias("year_rated")
