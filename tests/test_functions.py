"""Tests for column expressions on hand-picked values, with ANSI mode on and off."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starcast.functions.ratings import has_finite_rating, is_on_scale
from starcast.functions.text import (
    explode_genres,
    parse_decimal,
    parse_integer,
    release_year,
)
from starcast.functions.times import year_rated
from tests.made_up import INF, LONG_MAX, LONG_MIN, NAN
from tests.support import assert_same_rows, session_settings


@pytest.fixture(params=["true", "false"], autouse=True)
def each_ansi_mode(request, spark):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def assert_expression_results(
    table, schema: str, expression, expected: list[tuple]
) -> None:
    input_df = table([(value,) for value, _ in expected], schema)
    assert_same_rows(input_df.select("*", expression), expected)


def test_parse_integer_accepts_only_signed_ascii_digits_within_64_bits(table):
    valid_cases = [
        (text, int(text))
        for text in ("007", "+7", " -7 ", str(LONG_MAX), str(LONG_MIN), "0" * 40 + "1")
    ]
    invalid_inputs = [
        "",
        " ",
        "7.0",
        "7.",
        "1e3",
        "+-7",
        "\t7",
        "7\n",
        "7\u2028",
        "7 7",
        "\uff17",
        str(LONG_MAX + 1),
        "NA",
        None,
    ]
    assert_expression_results(
        table,
        "text string",
        parse_integer(F.col("text")),
        valid_cases + [(text, None) for text in invalid_inputs],
    )


def test_parse_decimal_accepts_only_plain_decimal_notation(table):
    valid_cases = [(".5", 0.5), ("4.", 4.0), (" +3.50 ", 3.5), ("-1", -1.0)]
    invalid_inputs = [
        "",
        ".",
        "+",
        "1.2.3",
        "3,5",
        "1e0",
        "NaN",
        "inf",
        "4d",
        "4f",
        "0x4",
        "4\x85",
        None,
    ]
    assert_expression_results(
        table,
        "text string",
        parse_decimal(F.col("text")),
        valid_cases + [(text, None) for text in invalid_inputs],
    )


def test_release_year_is_extracted_by_position(table):
    cases = [
        ("Red Kite (1995)", 1995),
        ("\U0001f3ac 1975\U0001f3ac", 1975),
        ("Padded ( 85 )", 85),
        ("1984", 198),
        ("12", 1),
        ("1", None),
        ("X (1999) ", None),
        ("X (-199)", None),
        ("No Year", None),
        ("", None),
        (None, None),
    ]
    assert_expression_results(table, "title string", release_year(), cases)


def test_year_rated_uses_utc_and_is_null_when_out_of_range(table):
    cases = [
        (946_684_799, 1999),
        (946_684_800, 2000),
        (0, 1970),
        (-1, 1969),
        (-62_135_596_800, 1),
        (-62_135_596_801, None),
        (253_402_300_799, 9999),
        (253_402_300_800, None),
        (LONG_MIN, None),
        (LONG_MAX, None),
        (None, None),
    ]
    assert_expression_results(table, "rated_at bigint", year_rated(), cases)


def test_explode_genres_preserves_raw_values_and_all_rows(table):
    movies = table(
        [(1, "Spy|Spy| spy|"), (2, ""), (3, None)], "movie_id int, genres string"
    )
    expected = [(1, "Spy"), (1, "Spy"), (1, " spy"), (1, ""), (2, ""), (3, None)]
    assert_same_rows(movies.select("movie_id", explode_genres()), expected)


def test_has_finite_rating_rejects_nan_infinity_and_null(table):
    cases = [
        (4.5, True),
        (-1.0, True),
        (NAN, False),
        (INF, False),
        (-INF, False),
        (None, False),
    ]
    assert_expression_results(table, "rating double", has_finite_rating(), cases)


def test_is_on_scale_accepts_only_half_star_steps_in_range(table):
    cases = [
        (0.5, True),
        (5.0, True),
        (0.0, False),
        (3.7, False),
        (5.5, False),
        (NAN, False),
    ]
    assert_expression_results(table, "rating double", is_on_scale(), cases)
