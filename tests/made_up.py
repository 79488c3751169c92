"""Small synthetic test tables covering the edge cases that the jobs must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from starcast.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
HOT_USER, HOT_MOVIE = 7, 3

_ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}

EDGE_CASE_MOVIES = [
    (901, None, None),
    (902, "", ""),
    (903, "1984", "Spy|Spy"),
    (904, "Trailing (1999) ", "Spy|"),
    (905, "Padded ( 85 )", " Spy|spy"),
    (906, "Twin (2001)", "Heist"),
    (907, "Twin (2001)", "Heist|Dance"),
    (908, "twin (2001)", "|"),
    (909, "Caf\u00e9 \U0001f3ac (1987)", "\U0001f3ac|\uff21"),
    (910, "Cafe\u0301 \U0001f3ac (1987)", "Dance"),
    (911, "Wide (\uff11\uff19\uff19\uff19)", "Dance"),
    (912, "Signed (-199)", None),
    (913, "Ends in a picture 1975\U0001f3ac", "Heist"),
    (LONG_MAX, "Last id (2010)", "Spy"),
]

# Deliberately corrupted archive lines.
EDGE_CASE_RATING_LINES = [
    "",
    "   ",
    "\t",
    "user::movie::stars::time",
    "1::2::3",
    "1::2::3::4::",
    "1:::2::3::4",
    "::::::",
    " 5 :: +6 :: .5 :: 007 ",
    "5::7::4.::-1",
    "5::8::1e0::1",
    "5::8::NaN::1",
    "5::8::3,5::1",
    "5::8::.::1",
    '5::8::"4::1',
    "5::8::\uff14::1",
    "5::8::4::1\u2028",
    "5\t::8::4::1",
    "5.0::8::4::1",
    "9223372036854775807::9::4::-9223372036854775808",
    "9223372036854775808::9::4::1",
    "5::9::7::1",
    "5::99999::4::1",
    "5::50::4::1",
]
EDGE_CASE_MOVIE_LINES = [
    "",
    "50::One title (1990)::Spy",
    "50::Another title (1991)::Heist",
    "49::Twice (1992)::Spy",
    "49::Twice (1992)::Spy",
    " 51 ::a: b::x::y",
    "52::No genres",
    "53",
    'x54::"Go", Again (2001)::Dance',
]


def write_table(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a single Parquet file using the schema of ``table_name``."""
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write every table to ``data_dir`` and return its path. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def make_edge_case_ratings(n_rows: int, seed: int) -> list[tuple]:
    """Generate skewed ratings with nulls, extreme values and duplicates.

    One hot user and one hot movie each account for about a third of the rows.
    """
    rng = random.Random(seed)

    def maybe_inject_edge_case(value, edge_cases: Sequence):
        return rng.choice(edge_cases) if rng.random() < 0.06 else value

    rows = []
    for _ in range(n_rows):
        user = HOT_USER if rng.random() < 1 / 3 else int(rng.paretovariate(0.45)) % 400
        movie = (
            HOT_MOVIE
            if rng.random() < 1 / 3
            else rng.choice([rng.randrange(60), rng.randrange(901, 914)])
        )
        rating = (
            min(max(round(6.5 + movie % 3 - user % 2 + rng.gauss(0, 1.5)), 1), 10) / 2
        )
        rows.append(
            (
                maybe_inject_edge_case(
                    user, [None, None, None, -4, LONG_MIN, LONG_MAX, 2**32 + HOT_USER]
                ),
                maybe_inject_edge_case(
                    movie,
                    [None, -9, LONG_MAX, 2**32 + HOT_MOVIE, rng.randrange(1000, 1200)],
                ),
                maybe_inject_edge_case(
                    rating, [None, NAN, INF, -INF, 0.0, -1.0, 3.7, 7.0]
                ),
                maybe_inject_edge_case(
                    rng.randrange(1_100_000_000, 1_300_000_000),
                    [None, 0, -1, 1_200_000_000_000, LONG_MIN],
                ),
            )
        )
    return rows + rows[:40]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate edge-case rows for the input tables, keyed by table name."""
    rng = random.Random(5)
    genres = ["Spy", "Heist", "Dance", "Folk Tale"]
    movies = [
        (n, f"Film {n} ({1950 + n})", "|".join(rng.sample(genres, 1 + n % 3)))
        for n in range(48)
    ]
    arrival_times = [1_300_000_000 + rng.randrange(500_000) for _ in range(1540)] + [
        LONG_MAX,
        LONG_MIN,
    ]
    events = [
        (n, *row, arrival_times[-1 - n])
        for n, row in enumerate(make_edge_case_ratings(1500, 4))
    ]
    rating_lines = [
        "::".join(map(str, row)) for row in make_edge_case_ratings(1500, 6)
    ] + EDGE_CASE_RATING_LINES
    movie_lines = [
        "::".join(map(str, movie)) for movie in movies
    ] + EDGE_CASE_MOVIE_LINES
    return {
        "ratings": make_edge_case_ratings(4000, 1),
        "test_ratings": make_edge_case_ratings(1800, 2),
        "validation_ratings": make_edge_case_ratings(500, 3),
        "movies": movies + EDGE_CASE_MOVIES + [(5000, "Never rated (2000)", "Unseen")],
        "rating_feed": events + rng.sample(events, 200),
        "score_requests": [
            (n, user, movie)
            for n, (user, movie, *_) in enumerate(make_edge_case_ratings(300, 7))
        ],
        "rating_lines": rng.sample(
            [(3 * n, line) for n, line in enumerate(rating_lines)], len(rating_lines)
        ),
        "movie_lines": list(enumerate(movie_lines)),
    }


def make_latent_factor_ratings(
    n_rows: int, seed: int, n_users: int = 300, n_movies: int = 80
) -> list[tuple]:
    """Generate ratings from latent factors, which a factor model can learn but an additive effects model cannot."""
    factor_rng = np.random.default_rng(0)
    user_factors = factor_rng.normal(0, 0.7, (n_users, 2))
    movie_factors = factor_rng.normal(0, 0.7, (n_movies, 2))
    rng = np.random.default_rng(seed)
    user_ids = rng.integers(n_users, size=n_rows)
    movie_ids = rng.integers(n_movies, size=n_rows)
    ratings = (
        np.round(
            2
            * (
                3.2
                + (user_factors[user_ids] * movie_factors[movie_ids]).sum(axis=1)
                + rng.normal(0, 0.2, n_rows)
            )
        )
        / 2
    )
    return [
        (int(u) << 32, int(m) << 32, float(r), 1_200_000_000)
        for u, m, r in zip(user_ids, movie_ids, ratings)
    ]
