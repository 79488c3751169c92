"""Tests for reading, auditing and ingesting archive files. All lines are synthetic; some are deliberately malformed."""

from __future__ import annotations

import gzip

from starcast.analysis.audit import audit_rating_lines
from starcast.plans.ingest import ingest_archive
from starcast.sources.archive import read_movies, read_ratings
from starcast.sources.tables import LINE_SCHEMA
from tests.support import assert_same_rows, write_lines


def test_read_ratings_returns_one_row_per_line(spark, tmp_path):
    lines = [
        "1::10::4.5::99",
        "1::10::4.5::99",
        "",
        '2::"10::NA::',
        "3::10::4",
        "1:::2::3::4",
    ]
    assert_same_rows(
        read_ratings(spark, write_lines(tmp_path / "ratings.dat", lines)),
        [
            (1, 10, 4.5, 99, None),
            (1, 10, 4.5, 99, None),
            (None, None, None, None, ""),
            (2, None, None, None, None),
            (None, None, None, None, "3::10::4"),
            (1, None, 3.0, 4, None),
        ],
    )


def test_read_ratings_handles_gzip_and_crlf_line_endings(spark, tmp_path):
    path = tmp_path / "ratings.dat.gz"
    path.write_bytes(gzip.compress(b"1::10::4::99\r\n2::20::3::98\r\n"))
    assert_same_rows(
        read_ratings(spark, str(path)), [(1, 10, 4.0, 99, None), (2, 20, 3.0, 98, None)]
    )


def test_read_movies_preserves_text_verbatim(spark, tmp_path):
    lines = [
        "1::a: b::x::y",
        "2::a",
        ' 3 ::"Go", Again (2001) ::Drama',
        "abc::Café::",
        "",
    ]
    assert_same_rows(
        read_movies(spark, write_lines(tmp_path / "movies.dat", lines)),
        [
            (1, "a: b", "x::y"),
            (2, "a", ""),
            (3, '"Go", Again (2001) ', "Drama"),
            (None, "Café", ""),
            (None, "", ""),
        ],
    )


def test_ingest_fans_out_on_duplicate_movie_ids_and_is_idempotent(
    tmp_path, output, each_join_route
):
    ratings_path = write_lines(
        tmp_path / "ratings.dat", ["1::10::4::5", "1::20::3::6", "1::x::2::7", "broken"]
    )
    movies_path = write_lines(
        tmp_path / "movies.dat",
        ["10::First::Spy", "10::Second::Heist", "x::No id::Dance"],
    )
    expected = [
        (1, 10, 4.0, 5, "First", "Spy"),
        (1, 10, 4.0, 5, "Second", "Heist"),
        (1, 20, 3.0, 6, None, None),
        (1, None, 2.0, 7, None, None),
    ]
    for _ in range(2):
        assert_same_rows(ingest_archive(ratings_path, movies_path, output), expected)
        assert_same_rows(output.read("bad_lines"), [("broken",)])


def test_audit_classifies_each_line_by_first_failed_check(table):
    rating_lines = [
        (1, "1::10::4::5"),
        (2, "2::10::9::5"),
        (3, "2::10::4::5"),
        (4, "  "),
        (5, "2::010::3::6"),
        (6, "1::10"),
        (7, "1::10::x::5"),
        (8, "1::30::4::5"),
        (9, "1::20::4::5"),
        (10, "1::10::4::5"),
        (11, "2::10::4::5"),
    ]
    movie_lines = [(1, "10::A::Spy"), (2, "20::B::Spy"), (3, " 20::C::Spy")]
    assert_same_rows(
        audit_rating_lines(
            table(rating_lines, LINE_SCHEMA), table(movie_lines, LINE_SCHEMA)
        ),
        [
            ("ok", 2, 1),
            ("off_scale", 1, 2),
            ("blank", 1, 4),
            ("repeated_pair", 3, 5),
            ("field_count", 1, 6),
            ("bad_number", 1, 7),
            ("unlisted_movie", 1, 8),
            ("ambiguous_movie", 1, 9),
        ],
    )
