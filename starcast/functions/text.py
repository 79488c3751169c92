"""Parse numbers, years and genre names from strings. Malformed input returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats, with optional surrounding spaces. Spark's casts alone would also accept 1e0 or NaN.
_DIGITS = r"\A *[0-9]+ *\z"
_INTEGER = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *\z"


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse optionally signed ASCII digits with at most one decimal point as a double."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def release_year(title_col: str = "title") -> Column:
    """Extract the year from a title suffix like ``(1987)``, by position: fifth-last to second-last character."""
    year_text = F.substring(title_col, -5, 4)
    return F.when(year_text.rlike(_DIGITS), year_text.try_cast("int"))


def genre_list(genres_col: str = "genres") -> Column:
    """Split pipe-delimited genres into an array, verbatim and in order, keeping empty and duplicate names."""
    return F.split(genres_col, r"\|")


def explode_genres(genres_col: str = "genres") -> Column:
    """Explode genres into one row per name, or a single null row if the column is null."""
    return F.explode_outer(genre_list(genres_col))
