"""Rating statistics by title, genre and release year.

These are movie-level attributes, so ratings are pre-aggregated with :func:`movie_totals`. Titles are then parsed and
genres split once per movie rather than once per rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.analysis.totals import rating_totals, roll_up_totals
from starcast.functions.ratings import has_finite_rating
from starcast.functions.text import explode_genres, genre_list, release_year
from starcast.functions.times import year_rated
from starcast.operators.frames import create_small_df, union_all
from starcast.operators.interactions import enrich_with_movies
from starcast.operators.lookup import Lookup
from starcast.operators.ordering import with_row_number, top_with_ties
from starcast.operators.smoothing import local_quadratic_trend


def with_release_year(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add the movie's ``year_released`` to each rating."""
    return enrich_with_movies(
        ratings, movies.select("movie_id", release_year().alias("year_released"))
    )


def explode_by_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Explode each rating into one row per ``genre``, or a single row with a null genre if its movie has none."""
    enriched = enrich_with_movies(
        ratings, movies.select("movie_id", genre_list().alias("genre_list"))
    )
    return enriched.select(
        *ratings.columns, F.explode_outer("genre_list").alias("genre")
    )


def movie_totals(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute :func:`rating_totals` per movie and join title and genres, which are null for ids not in ``movies``."""
    return rating_totals(ratings, "movie_id").join(movies, "movie_id", "left")


def by_genre(totals: DataFrame) -> DataFrame:
    """Return the row count and mean rating per genre. A rating counts once for each genre listed for its movie."""
    return roll_up_totals(totals.withColumn("genre", explode_genres()), "genre")


def rank_genres(totals: DataFrame) -> DataFrame:
    """Rank genres by descending rating count, as ``(genre, n, place)``."""
    return with_row_number(
        by_genre(totals).select("genre", "n"), [F.desc("n"), F.asc_nulls_last("genre")]
    )


def aggregate_by_release_year(totals: DataFrame, *keys: str) -> DataFrame:
    """Return the row count and mean rating, grouped by ``keys`` and release year."""
    return roll_up_totals(totals, *keys, release_year().alias("year_released"))


def rank_titles(totals: DataFrame) -> DataFrame:
    """Rank all titles by descending rating count, as ``(title, n, place)``."""
    return with_row_number(
        roll_up_totals(totals, "title").select("title", "n"),
        [F.desc("n"), F.asc_nulls_last("title")],
    )


def top_titles(totals: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` titles by rating count, including ties. Movies that share a title are counted together."""
    return top_with_ties(roll_up_totals(totals, "title"), "n", k)


def top_titles_per_genre(totals: DataFrame, k: int = 10) -> DataFrame:
    """Compute :func:`top_titles` per genre, excluding movies whose title or genres are null."""
    titles = roll_up_totals(
        totals.dropna(subset=["title", "genres"]).withColumn("genre", explode_genres()),
        "genre",
        "title",
    )
    return top_with_ties(titles, "n", k, by=["genre"])


def release_year_trend(totals: DataFrame) -> DataFrame:
    """Return the smoothed mean rating by release year. Years are weighted equally, regardless of rating count."""
    return local_quadratic_trend(
        aggregate_by_release_year(totals), "year_released", "mean_rating"
    )


def genre_release_year_trends(totals: DataFrame, min_years: int = 10) -> DataFrame:
    """Compute :func:`release_year_trend` for each genre with ratings for at least ``min_years`` release years."""
    yearly_means = aggregate_by_release_year(
        totals.withColumn("genre", F.explode(genre_list())), "genre"
    )
    return local_quadratic_trend(
        yearly_means, "year_released", "mean_rating", by=["genre"], min_points=min_years
    )


def movie_profiles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each catalogue movie with its release year, genre list, rating count, distinct users and mean rating."""
    rating_stats = ratings.where(has_finite_rating()).groupBy("movie_id")
    rating_stats = rating_stats.agg(
        F.count("*").alias("n"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"),
    )
    return movies.join(rating_stats, "movie_id", "left").select(
        "movie_id",
        "title",
        release_year().alias("year_released"),
        genre_list().alias("genre_list"),
        F.coalesce("n", F.lit(0)).alias("n"),
        F.coalesce("n_users", F.lit(0)).alias("n_users"),
        "mean_rating",
    )


def genre_year_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the rating count, exact distinct users, mean and share of yearly volume per genre and rating year."""
    finite_ratings = ratings.where(has_finite_rating()).select(
        "user_id", "movie_id", "rating", year_rated()
    )
    by_movie = rating_totals(finite_ratings, "movie_id", "year_rated").join(
        movies, "movie_id", "left"
    )
    genre_stats = roll_up_totals(
        by_movie.withColumn("genre", explode_genres()), "genre", "year_rated"
    )
    grouped = union_all(
        [genre_stats, _count_distinct_users_by_genre(finite_ratings, movies)]
    ).groupBy("genre", "year_rated")
    summary = grouped.agg(
        *(F.max(name).alias(name) for name in ("n", "n_users", "mean_rating"))
    ).fillna(0, ["n_users"])
    return summary.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy("year_rated"))
    )


def _count_distinct_users_by_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count distinct users as ``(genre, year_rated, n_users)``, omitting groups with no users.

    Genres are encoded as bitmasks in 64-bit words, so a user's genres for a year are shuffled as one integer per word
    rather than one row per rating and genre. Bit 0 of word 0 is the null genre, also used for ids not in ``movies``.
    """
    movie_genres = movies.select("movie_id", explode_genres().alias("genre"))
    genres = (
        movie_genres.select("genre")
        .union(create_small_df(ratings.sparkSession, [(None,)], "genre string"))
        .distinct()
    )
    indexed_genres = with_row_number(genres, [F.asc_nulls_first("genre")], "bit")
    genre_bits = Lookup.of(indexed_genres.withColumn("bit", F.col("bit") - 1), "genre")
    movie_masks = (
        genre_bits.join_to(movie_genres, null_matches=True)
        .groupBy("movie_id", F.expr("bit div 64").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, bit % 64))").alias("mask"))
    )
    rating_masks = (
        Lookup.of(movie_masks, "movie_id")
        .join_to(ratings.dropna(subset="user_id"))
        .fillna({"word": 0, "mask": 1})
    )
    user_masks = rating_masks.groupBy("user_id", "year_rated", "word").agg(
        F.bit_or("mask").alias("mask")
    )
    user_counts = (
        user_masks.groupBy("year_rated", "word", "mask")
        .agg(F.count("*").alias("n_users"))
        .withColumn("position", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .where(F.bit_get("mask", "position") == 1)
        .groupBy("year_rated", (F.col("word") * 64 + F.col("position")).alias("bit"))
        .agg(F.sum("n_users").alias("n_users"))
    )
    return genre_bits.by("bit").join_to(user_counts).drop("bit")
