"""Table profiling: row counts, data types, missing values and distinct counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.literals import bigint_lit
from starcast.functions.ratings import finite_rating, is_on_scale
from starcast.operators.frames import union_with_label, union_all
from starcast.operators.interactions import count_by, enrich_with_movies
from starcast.operators.lookup import Lookup
from starcast.operators.ordering import top_k_rows
from starcast.operators.splitting import KnownIds
from starcast.storage import checkpoint

_PREVIEW_ORDER = ("user_id", "movie_id", "rated_at", "rating")


def is_missing(df: DataFrame, column: str) -> Column:
    """Return whether ``column`` is null or NaN. Empty strings do not count as missing."""
    is_float = df.schema[column].dataType.typeName() in ("float", "double")
    return F.isnull(column) | F.isnan(column) if is_float else F.isnull(column)


def count_missing_in_row(df: DataFrame) -> Column:
    """Count the missing values in each row."""
    return sum((is_missing(df, column).cast("int") for column in df.columns), F.lit(0))


def count_missing_cells(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_missing``, the total number of missing values in ``df``."""
    return df.agg(
        F.coalesce(F.sum(count_missing_in_row(df)), F.lit(0)).alias("n_missing")
    )


def count_distinct_with_null(column: str) -> Column:
    """Return an aggregate expression for the exact distinct count, treating null as one value."""
    return F.count_distinct(column) + (F.count_if(F.isnull(column)) > 0).cast("bigint")


def preview_ratings(ratings: DataFrame, movies: DataFrame, k: int = 6) -> DataFrame:
    """Return the first ``k`` ratings by user, movie, timestamp and value, with their ``place``, title and genres."""
    return enrich_with_movies(
        top_k_rows(ratings, [F.asc_nulls_last(name) for name in _PREVIEW_ORDER], k),
        movies,
    )


def profile_column(
    df: DataFrame, column: str, ordinal: int, weight: str | None = None
) -> DataFrame:
    """Return a one-row column profile, optionally weighted by ``weight``. Missing values are one distinct value."""
    value = F.when(~is_missing(df, column), F.col(column))
    value_counts = df.groupBy(value.alias("value")).agg(
        (F.sum(weight) if weight else F.count("*")).alias("n")
    )
    return value_counts.agg(
        F.lit(column).alias("column_name"),
        F.lit(ordinal).alias("ordinal"),
        F.lit(df.schema[column].dataType.simpleString()).alias("data_type"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum(F.when(F.isnull("value"), F.col("n"))), F.lit(0)).alias(
            "n_missing"
        ),
        F.count("*").alias("n_distinct"),
    )


def profile_enriched_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Run :func:`profile_column` on each column of ``ratings`` left-joined to ``movies``.

    Movie columns are profiled from one weighted row per movie, which avoids duplicating titles for every rating.
    """
    by_movie = checkpoint(
        count_by(ratings, "movie_id").join(movies, "movie_id", "left")
    )
    columns = [*ratings.columns, *movies.drop("movie_id").columns]
    return union_all(
        (
            profile_column(by_movie, name, ordinal, weight="n")
            if name in movies.columns
            else profile_column(ratings, name, ordinal)
        )
        for ordinal, name in enumerate(columns, start=1)
    )


def validate_rating_sets(
    rating_sets: Mapping[str, DataFrame], training: str, movies: DataFrame | None = None
) -> DataFrame:
    """Return one row of data quality checks per rating set. Failures are reported in ``passed`` rather than raised.

    ``n_unseen`` counts rows with an id that is null or absent from the set named by ``training``. If ``movies`` is
    given, its columns are joined first so that their missing values count towards ``n_missing``.
    """
    known_ids = KnownIds(rating_sets[training])
    movie_lookup = None if movies is None else Lookup.of_stored(movies, "movie_id")

    def validate_set(name: str, ratings: DataFrame) -> DataFrame:
        df = ratings if movie_lookup is None else movie_lookup.join_to(ratings)
        df = df.select(
            "user_id", "movie_id", "rating", count_missing_in_row(df).alias("n_missing")
        )
        if name == training:
            flagged = df.withColumn(
                "known", F.isnotnull("user_id") & F.isnotnull("movie_id")
            )
            n_users, n_movies = (
                bigint_lit(ids.n_rows) for ids in (known_ids.users, known_ids.movies)
            )
        else:
            flagged = known_ids.flag(df)
            n_users, n_movies = (
                ratings.agg(count_distinct_with_null(key)).scalar()
                for key in ("user_id", "movie_id")
            )
        metrics = flagged.agg(
            F.count("*").alias("n_rows"),
            F.coalesce(F.sum("n_missing"), F.lit(0)).alias("n_missing"),
            F.count_if(F.col("rating") == 0).alias("n_zero"),
            F.count_if(~is_missing(df, "rating") & ~is_on_scale()).alias("n_off_scale"),
            F.count_if(~F.col("known")).alias("n_unseen"),
            F.avg(finite_rating()).alias("mean_rating"),
        )
        return metrics.select(
            "n_rows",
            n_users.alias("n_users"),
            n_movies.alias("n_movies"),
            *metrics.columns[1:],
        )

    checks = union_with_label(
        "set_name",
        {name: validate_set(name, ratings) for name, ratings in rating_sets.items()},
    )
    return checks.withColumn(
        "passed", F.col("n_missing") + F.col("n_off_scale") + F.col("n_unseen") == 0
    )
