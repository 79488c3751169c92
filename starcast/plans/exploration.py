"""Write the tables and summary statistics for exploratory analysis of the ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.analysis import activity, catalogue
from starcast.analysis.totals import rating_totals, roll_up_totals
from starcast.functions.times import year_rated
from starcast.operators.frames import union_with_label
from starcast.session import run_concurrently
from starcast.storage import Folder, checkpoint


def write_analysis_tables(
    ratings: DataFrame, movies: DataFrame, output: Folder
) -> dict[str, DataFrame]:
    """Write and return ``by_genre`` (including both year columns), ``with_year_released`` and ``with_year_rated``."""
    release_year_df = catalogue.with_release_year(ratings, movies)
    genre_df = catalogue.explode_by_genre(release_year_df, movies)
    return output.write_all(
        {
            "by_genre": genre_df.select(
                *ratings.columns, "genre", "year_released", year_rated()
            ),
            "with_year_released": release_year_df,
            "with_year_rated": ratings.select("*", year_rated()),
        }
    )


def write_exploration_report(
    ratings: DataFrame, movies: DataFrame | None, output: Folder
) -> dict[str, DataFrame]:
    """Write and return the exploration report tables: ``sections``, five histograms and the release-year trend.

    ``sections`` has the row count and mean rating per rating value, top title, genre, release year and rating year.
    Pass ``movies=None`` if the ratings already have ``title`` and ``genres``. All tables derive from three
    aggregations of the ratings.
    """
    has_ids = (F.isnotnull("user_id") & F.isnotnull("movie_id")).alias("has_ids")
    if movies is None:
        title_totals = rating_totals(ratings, "movie_id", has_ids, "title", "genres")
    else:
        title_totals = rating_totals(ratings, "movie_id", has_ids).join(
            movies, "movie_id", "left"
        )
    movie_totals, user_totals, value_year_totals = run_concurrently(
        output.spark,
        lambda: checkpoint(title_totals),
        lambda: checkpoint(rating_totals(ratings, "user_id")),
        lambda: checkpoint(
            rating_totals(ratings, activity.rating_value().alias("value"), year_rated())
        ),
    )
    builders = {
        "sections": lambda: _build_report_sections(movie_totals, value_year_totals),
        "movie_popularity_histogram": lambda: activity.activity_histogram(
            roll_up_totals(movie_totals, "movie_id")
        ),
        "user_activity_histogram": lambda: activity.activity_histogram(user_totals),
        "movie_effect_histogram": lambda: activity.movie_effect_histogram(
            _aggregate_by_movie_id(movie_totals.where("has_ids"))
        ),
        "active_user_mean_histogram": lambda: activity.active_user_mean_histogram(
            user_totals
        ),
        "rating_year_histogram": lambda: activity.rating_year_histogram(
            value_year_totals
        ),
        "release_year_trend": lambda: catalogue.release_year_trend(movie_totals),
    }
    return output.write_all(
        dict(zip(builders, run_concurrently(output.spark, *builders.values())))
    )


def _aggregate_by_movie_id(movie_totals: DataFrame) -> DataFrame:
    """Aggregate to one row per movie, even if the archive lists a movie under several titles."""
    return movie_totals.groupBy("movie_id").agg(
        F.sum("n_rated").alias("n_rated"), F.sum("total").alias("total")
    )


def _build_report_sections(
    movie_totals: DataFrame, value_year_totals: DataFrame
) -> DataFrame:
    def to_numeric_section(df: DataFrame) -> DataFrame:
        return df.select(df[0].cast("double").alias("group_number"), "n", "mean_rating")

    def to_text_section(df: DataFrame) -> DataFrame:
        return df.select(df[0].alias("group_text"), "n", "mean_rating")

    sections = {
        "rating": to_numeric_section(roll_up_totals(value_year_totals, "value")),
        "top_title": to_text_section(catalogue.top_titles(movie_totals)),
        "year_released": to_numeric_section(
            catalogue.aggregate_by_release_year(movie_totals)
        ),
        "year_rated": to_numeric_section(
            roll_up_totals(value_year_totals, "year_rated")
        ),
        "genre": to_text_section(catalogue.by_genre(movie_totals)),
    }
    return union_with_label("section", sections).select(
        "section", "group_number", "group_text", "n", "mean_rating"
    )
