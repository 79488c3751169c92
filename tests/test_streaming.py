"""Check that streaming results are unaffected by batch boundaries, event order, redelivery and restarts."""

from __future__ import annotations

import math
import random
import re
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from starcast.queries import feed
from starcast.sources.tables import FEED_SCHEMA, stream_table
from starcast.storage import Folder
from starcast.streaming.effect_updates import MovieEffectStore
from starcast.streaming.ingest import ingest_arriving_files, merge_feed
from tests import made_up
from tests.support import assert_matches_sql, assert_same_rows, write_lines


def append_feed_file(data_dir: Path, events: list[tuple]) -> None:
    """Write the events to a new Parquet file in the rating feed."""
    feed_dir = data_dir / "rating_feed.parquet"
    feed_dir.mkdir(exist_ok=True)
    made_up.write_table(
        feed_dir / f"part-{len(list(feed_dir.iterdir()))}.parquet",
        "rating_feed",
        events,
    )


def inject_failure_after(monkeypatch, method_name: str) -> None:
    """Patch a ``Folder`` method to raise right after it runs, before the stream can checkpoint its progress."""
    original = getattr(Folder, method_name)

    def call_then_fail(*args):
        original(*args)
        raise OSError("made-up failure")

    monkeypatch.setattr(Folder, method_name, call_then_fail)


@pytest.mark.parametrize(
    "query, statement, failing_steps",
    [
        (
            feed.merge_rating_feed,
            feed.MERGE_RATING_FEED_SQL,
            ["publish", "mark_finished"],
        ),
        (feed.stream_movie_stats, feed.STREAM_MOVIE_STATS_SQL, ["publish"]),
        (feed.stream_daily_volume, feed.STREAM_DAILY_VOLUME_SQL, ["publish"]),
        (
            feed.stream_new_active_users,
            feed.STREAM_NEW_ACTIVE_USERS_SQL,
            ["publish", "mark_finished"],
        ),
        (
            feed.stream_prediction_error,
            feed.STREAM_PREDICTION_ERROR_SQL,
            ["publish", "mark_finished"],
        ),
        (
            feed.refresh_movie_effects,
            feed.REFRESH_MOVIE_EFFECTS_SQL,
            ["publish", "mark_finished"],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_results_survive_restarts_and_failures(
    spark, tmp_path, output, odd_dir, query, statement, failing_steps
):
    tables = made_up.make_edge_case_tables()
    for name in ("ratings", "movies"):
        made_up.write_table(tmp_path / f"{name}.parquet", name, tables[name])
    events = random.Random(1).sample(tables["rating_feed"], len(tables["rating_feed"]))

    append_feed_file(tmp_path, events[:600])
    query(spark, str(tmp_path), output.path)
    # Empty the historical ratings so that later runs must rely on persisted state.
    made_up.write_table(tmp_path / "ratings.parquet", "ratings", [])
    append_feed_file(tmp_path, events[500:1300])
    for step in failing_steps:
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            (StreamingQueryException, OSError), match="made-up"
        ):
            inject_failure_after(patch, step)
            query(spark, str(tmp_path), output.path)
    append_feed_file(tmp_path, events[1300:] + events[:900])
    query(spark, str(tmp_path), output.path)

    result = query(spark, str(tmp_path), output.path)
    assert result.count() > 0
    assert_matches_sql(result, statement, odd_dir)


def test_deduplicates_events_and_restores_session_state(spark, tmp_path, output):
    append_feed_file(
        tmp_path, [(1, 1, 1, 5.0, 0, 0)] * 30_000 + [(2, 1, 1, 2.0, 0, 86_401)]
    )
    original_conf = spark.conf.getAll
    assert_same_rows(
        feed.stream_daily_volume(spark, str(tmp_path), output.path),
        [(date(1970, 1, 1), 2, 1, 3.5)],
    )
    assert spark.conf.getAll == original_conf and not spark.streams.active


def test_merge_keeps_latest_rating_per_user_and_movie(spark, table, tmp_path, output):
    ratings = table(
        [
            (1, 1, 2.0, 50),
            (2, 1, 2.0, 50),
            (3, 1, 2.0, None),
            (4, 1, 2.0, 50),
            (4, 1, 3.0, 50),
        ]
    )
    late = (10, 1, 1, 5.0, 49, 60)
    same_timestamp = (12, 2, 1, 1.0, 50, 60)
    null_timestamp = (13, 3, 1, 1.0, None, 60)
    append_feed_file(
        tmp_path,
        [
            late,
            (11, 2, 1, 5.0, 50, 60),
            same_timestamp,
            null_timestamp,
            (14, 5, 1, 4.0, -1, 60),
        ],
    )
    assert_same_rows(
        merge_feed(ratings, stream_table(spark, str(tmp_path), "rating_feed"), output),
        [
            (1, 1, 2.0, 50, None),
            (2, 1, 1.0, 50, 12),
            (3, 1, 1.0, None, 13),
            (4, 1, 3.0, 50, None),
            (5, 1, 4.0, -1, 14),
        ],
    )


def test_ingests_each_incoming_line_exactly_once(tmp_path, output):
    incoming_dir = tmp_path / "incoming"
    incoming_dir.mkdir()
    assert ingest_arriving_files(str(incoming_dir), output).count() == 0
    # Synthetic lines, some deliberately malformed.
    write_lines(incoming_dir / "a.dat", ["1::2::3::4", "1::2::3::4", "broken"])
    assert ingest_arriving_files(str(incoming_dir), output).count() == 2
    write_lines(incoming_dir / "b.dat", ["1::2::3::4", ""])
    write_lines(incoming_dir / "c.dat", ["5::x::4.5::6"])
    for _ in range(2):
        ingested_df = ingest_arriving_files(
            str(incoming_dir), output, files_per_batch=1
        )
        assert_same_rows(ingested_df, [(1, 2, 3.0, 4)] * 3 + [(5, None, 4.5, 6)])
        assert_same_rows(output.read("bad_lines"), [("broken",), ("",)])


def test_batch_updates_all_movie_effects_idempotently(table, output):
    store = MovieEffectStore(output, lam=1)
    with pytest.raises(FileNotFoundError):
        store.effects()
    store.create(table([(1, 10, 4.0, 0), (1, 20, 2.0, 0)]))
    batch = table([(1, 2, 30, 0.0, 0, 0)] * 2, FEED_SCHEMA)
    assert store.update(batch) == store.update(batch) == 1
    assert_same_rows(store.effects(0), [(10, 1, 0.5, 3.0), (20, 1, -0.5, 3.0)])
    assert_same_rows(
        store.effects(), [(10, 1, 1.0, 2.0), (20, 1, 0.0, 2.0), (30, 1, -1.0, 2.0)]
    )
