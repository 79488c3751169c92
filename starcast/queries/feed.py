"""Incremental queries over ``rating_feed``. Rerunning with the same ``output`` processes only new events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.queries import sql
from starcast.sources.tables import read_table, stream_table
from starcast.storage import Folder
from starcast.streaming import monitors
from starcast.streaming.effect_updates import MovieEffectStore
from starcast.streaming.factor_updates import follow_factors
from starcast.streaming.ingest import merge_feed

_DEDUPLICATED_EVENTS_SQL = "(SELECT DISTINCT * FROM rating_feed)"


def _load_ratings_and_events(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "ratings"), stream_table(
        spark, data_dir, "rating_feed"
    )


def merge_rating_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert feed events into a table initialized from ``ratings``, keeping the latest rating per user and movie."""
    return merge_feed(
        *_load_ratings_and_events(spark, data_dir),
        Folder.given_or_fresh(spark, output, "current-ratings"),
    )


MERGE_RATING_FEED_SQL = f"""
SELECT * FROM (
    SELECT *, NULL AS event_id FROM ratings
    UNION ALL SELECT user_id, movie_id, rating, rated_at, event_id FROM {_DEDUPLICATED_EVENTS_SQL})
WHERE {sql.IS_USABLE}
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC) = 1
"""


def refresh_movie_effects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the feed to the stored movie effects as a single batch and return the effects before and after."""
    store = MovieEffectStore(Folder.given_or_fresh(spark, output, "movie-effects"))
    store.create(read_table(spark, data_dir, "ratings"))
    after = store.effects(store.update(read_table(spark, data_dir, "rating_feed")))
    before = store.effects(0).select(
        "movie_id", F.col("n_i").alias("n_before"), F.col("b_i").alias("b_i_before")
    )
    return before.join(after, "movie_id", "right").fillna(0, ["n_before"])


REFRESH_MOVIE_EFFECTS_SQL = f"""
WITH everything AS (FROM ratings UNION ALL SELECT user_id, movie_id, rating, rated_at FROM {_DEDUPLICATED_EVENTS_SQL}),
old AS (WITH {sql.effects()} SELECT * FROM movie_effects),
new AS (WITH {sql.effects('everything')} SELECT * FROM movie_effects)
SELECT movie_id, coalesce(old.n_i, 0) AS n_before, old.b_i AS b_i_before, new.n_i, new.b_i, new.mu
FROM new LEFT JOIN old USING (movie_id)
"""


def stream_movie_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the count and mean of streamed ratings per movie."""
    events = stream_table(spark, data_dir, "rating_feed")
    movies = read_table(spark, data_dir, "movies")
    return monitors.track_movie_stats(
        events, movies, Folder.given_or_fresh(spark, output, "movie-stats")
    )


STREAM_MOVIE_STATS_SQL = f"""
SELECT movie_id, title, count(*) AS n, avg(rating) AS mean_rating FROM {sql.enriched(_DEDUPLICATED_EVENTS_SQL)}
WHERE movie_id IS NOT NULL AND isfinite(rating) GROUP BY movie_id, title
"""


def stream_daily_volume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count streamed ratings by event date, including late-arriving events."""
    events = stream_table(spark, data_dir, "rating_feed")
    return monitors.track_daily_volume(
        events, Folder.given_or_fresh(spark, output, "daily-volume")
    )


STREAM_DAILY_VOLUME_SQL = f"""
SELECT {sql.utc_date('rated_at')} AS day_rated, count(*) AS n,
    count(*) FILTER (CAST(received_at AS HUGEINT) - rated_at > 86400) AS n_late, avg({sql.FINITE_RATING}) AS mean_rating
FROM {_DEDUPLICATED_EVENTS_SQL} GROUP BY day_rated
"""


def stream_new_active_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the users who reach the 100-rating threshold as a result of streamed ratings."""
    store = Folder.given_or_fresh(spark, output, "new-active-users")
    return monitors.track_new_active_users(
        *_load_ratings_and_events(spark, data_dir), store
    )


STREAM_NEW_ACTIVE_USERS_SQL = f"""
SELECT user_id, count(*) FILTER (is_old) AS n_before, count(*) AS n, avg(rating) AS mean_rating
FROM (SELECT user_id, rating, true AS is_old FROM ratings UNION ALL SELECT user_id, rating, false FROM {_DEDUPLICATED_EVENTS_SQL})
WHERE user_id IS NOT NULL AND isfinite(rating) GROUP BY user_id HAVING n_before < 100 AND n >= 100
"""


def stream_prediction_error(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the daily RMSE of a static effects model on streamed ratings and compare it with the target RMSE."""
    store = Folder.given_or_fresh(spark, output, "prediction-error")
    return monitors.track_prediction_error(
        *_load_ratings_and_events(spark, data_dir), store
    )


STREAM_PREDICTION_ERROR_SQL = f"""
WITH {sql.effects()}
SELECT {sql.utc_date('received_at')} AS day_received, count(*) AS n, count(*) - count(b_i + b_u) AS n_unseen,
    sqrt(avg(pow(rating - (SELECT mu FROM mean) - coalesce(b_i, 0) - coalesce(b_u, 0), 2))) AS rmse,
    rmse < 0.86490 AS meets_target
FROM {sql.usable(_DEDUPLICATED_EVENTS_SQL)} LEFT JOIN movie_effects USING (movie_id) LEFT JOIN user_effects USING (user_id)
GROUP BY day_received
"""


def stream_factor_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Initialize user and movie factors from a full fit, then update them incrementally from streamed ratings."""
    return follow_factors(
        *_load_ratings_and_events(spark, data_dir),
        Folder.given_or_fresh(spark, output, "live-factors"),
    )
