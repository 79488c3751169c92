"""Ingest a ratings archive into a table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starcast.operators.lookup import Lookup
from starcast.sources.archive import (
    bad_lines,
    filter_well_formed_lines,
    read_movies,
    read_ratings,
)
from starcast.storage import Folder


def ingest_archive(ratings_path: str, movies_path: str, output: Folder) -> DataFrame:
    """Left join ratings to movie titles and genres, write the result as ``ratings``, and return that table.

    A rating appears once per matching movie record, or once with null title and genres if there is no match.
    Lines that do not have four fields are written to ``bad_lines``. A rerun overwrites both tables.
    """
    parsed_df = read_ratings(output.spark, ratings_path)
    movie_lookup = Lookup.of(
        read_movies(output.spark, movies_path).dropna(subset="movie_id"), "movie_id"
    )
    tables = {
        "ratings": movie_lookup.join_to(filter_well_formed_lines(parsed_df)),
        "bad_lines": bad_lines(parsed_df),
    }
    return output.write_all(tables)["ratings"]
