"""Metrics maintained incrementally from a stream of rating events.

Events are deduplicated by ``event_id`` no matter how late they arrive, so results are independent of batch size,
arrival order and restarts. Each job needs its own output directory and returns the current state of its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.ratings import finite_rating, has_finite_rating, is_usable
from starcast.functions.times import SECONDS_PER_DAY, utc_date
from starcast.models.effects import EffectsModel, TrainingSet
from starcast.models.evaluation import error, with_meets_target
from starcast.operators.interactions import ACTIVE_USER_RATINGS
from starcast.storage import Folder
from starcast.streaming.runner import (
    for_each_batch,
    materialize_aggregate,
    deduplicate_events,
)
from starcast.streaming.upserts import UpsertTable

_INITIAL_TOTALS_SCHEMA = "user_id bigint, n_before bigint, total_before double"
_NEWLY_ACTIVE_SCHEMA = "user_id bigint, n_before bigint, n bigint, mean_rating double"
_ERROR_SCHEMA = "day_received date, n bigint, n_unseen bigint, squared_errors double"


def track_movie_stats(
    events: DataFrame, movies: DataFrame, output: Folder
) -> DataFrame:
    """Return ``(movie_id, title, n, mean_rating)`` over events with a non-null movie id and a finite rating."""
    valid_events = deduplicate_events(
        events.where(F.isnotnull("movie_id") & has_finite_rating()).select(
            "event_id", "movie_id", "rating"
        )
    )
    stats = valid_events.groupBy("movie_id").agg(
        F.count("*").alias("n"), F.avg("rating").alias("mean_rating")
    )
    stored_stats = materialize_aggregate(stats, output, "movie_stats")
    return stored_stats.join(movies, "movie_id", "left").select(
        "movie_id", "title", "n", "mean_rating"
    )


def track_daily_volume(
    events: DataFrame, output: Folder, late_threshold_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Return ``(day_rated, n, n_late, mean_rating)``; an event is late if its arrival delay exceeds the threshold."""
    is_late = (
        F.col("received_at").cast("decimal(20, 0)") - F.col("rated_at")
        > late_threshold_seconds
    )
    daily_volume = deduplicate_events(
        events.select("event_id", "rating", "rated_at", "received_at")
    )
    daily_volume = daily_volume.groupBy(utc_date("rated_at").alias("day_rated")).agg(
        F.count("*").alias("n"),
        F.count_if(is_late).alias("n_late"),
        F.avg(finite_rating()).alias("mean_rating"),
    )
    return materialize_aggregate(daily_volume, output, "daily_volume")


def track_new_active_users(
    ratings: DataFrame,
    events: DataFrame,
    output: Folder,
    min_ratings: int = ACTIVE_USER_RATINGS,
) -> DataFrame:
    """Return ``(user_id, n_before, n, mean_rating)`` for users who reach ``min_ratings`` through streamed events.

    Only the first run reads ``ratings``, to store each user's initial totals.
    """
    is_valid = F.isnotnull("user_id") & has_finite_rating()
    initial_totals = UpsertTable(
        output / "starting_totals", _INITIAL_TOTALS_SCHEMA, ["user_id"], ["n_before"]
    )
    initial_totals.create(_aggregate_user_totals(ratings.where(is_valid), "before"))
    table = UpsertTable(
        output / "newly_active", _NEWLY_ACTIVE_SCHEMA, ["user_id"], ["n"]
    )
    table.create()

    def upsert_newly_active(updated_totals: DataFrame, batch_id: int) -> None:
        user_totals = updated_totals.join(
            initial_totals.look_up(updated_totals), "user_id", "left"
        ).fillna(0, ["n_before", "total_before"])
        n_ratings = F.col("n_before") + F.col("n_events")
        mean_rating = (F.col("total_before") + F.col("total_events")) / n_ratings
        newly_active = user_totals.where(
            (F.col("n_before") < min_ratings) & (n_ratings >= min_ratings)
        )
        table.upsert(
            newly_active.select(
                "user_id",
                "n_before",
                n_ratings.alias("n"),
                mean_rating.alias("mean_rating"),
            ),
            batch_id,
        )

    valid_events = deduplicate_events(
        events.where(is_valid).select("event_id", "user_id", "rating")
    )
    for_each_batch(
        _aggregate_user_totals(valid_events, "events"),
        output,
        upsert_newly_active,
        mode="update",
    )
    return table.read()


def _aggregate_user_totals(df: DataFrame, suffix: str) -> DataFrame:
    return df.groupBy("user_id").agg(
        F.count("*").alias(f"n_{suffix}"), F.sum("rating").alias(f"total_{suffix}")
    )


def track_prediction_error(
    ratings: DataFrame, events: DataFrame, output: Folder
) -> DataFrame:
    """Return ``(day_received, n, n_unseen, rmse, meets_target)`` for an effects model that is never retrained.

    The first run fits the model on ``ratings`` and saves it. Unknown ids get effect 0 and their events count as unseen.
    """
    (output / "model").fill_once(
        lambda model_dir: TrainingSet(ratings).fit_effects().save(model_dir)
    )
    model = EffectsModel.load(output / "model")
    table = UpsertTable(output / "daily_errors", _ERROR_SCHEMA, ["day_received"], ["n"])
    table.create()

    def upsert_daily_errors(batch_df: DataFrame, batch_id: int) -> None:
        errors = model.predict(batch_df, unseen_as_zero=True).select(
            utc_date("received_at").alias("day_received"),
            F.lit(1).alias("n"),
            (F.isnull("b_i") | F.isnull("b_u")).cast("int").alias("n_unseen"),
            (error() * error()).alias("squared_errors"),
        )
        errors_by_day = errors.unionByName(table.read()).groupBy("day_received")
        table.upsert(
            errors_by_day.agg(
                *(F.sum(name).alias(name) for name in errors.columns[1:])
            ),
            batch_id,
        )

    for_each_batch(
        deduplicate_events(events.where(is_usable()).drop("rated_at")),
        output,
        upsert_daily_errors,
    )
    rmse = F.sqrt(F.col("squared_errors") / F.col("n"))
    return with_meets_target(
        table.read().select("day_received", "n", "n_unseen", rmse.alias("rmse"))
    )
