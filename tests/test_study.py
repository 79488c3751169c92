"""Tests for the jobs that start from archive files, including the end-to-end study pipeline."""

from __future__ import annotations

import os
from dataclasses import replace
from pathlib import Path

import pytest
from starcast.models.evaluation import score
from starcast.plans import study
from starcast.plans.ingest import ingest_archive
from starcast.plans.study_sets import StudySets, prepare_study_sets, verify_sets
from starcast.queries import activity, catalogue, preparation
from starcast.storage import Folder
from tests import made_up
from tests.support import (
    assert_same_rows,
    collect_rows,
    usable,
    measure_io_rows,
    write_lines,
)


@pytest.fixture(scope="module")
def archive(tmp_path_factory):
    """Write synthetic ratings and movies files, mixing latent-factor ratings with malformed lines."""
    archive_dir = tmp_path_factory.mktemp("archive")
    tables = made_up.make_edge_case_tables()
    latent_lines = [
        "::".join(map(str, row)) for row in made_up.make_latent_factor_ratings(9000, 1)
    ]
    ratings_path = write_lines(
        archive_dir / "ratings.dat",
        latent_lines + [line for _, line in tables["rating_lines"]],
    )
    return ratings_path, write_lines(
        archive_dir / "movies.dat", [line for _, line in tables["movie_lines"]]
    )


def get_file_mtimes(store: Folder) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(store.path).rglob("*")}


@pytest.mark.parametrize(
    ("test_ids", "validation_ids", "failed"),
    [
        ((1, 20), (3, 10), "validation_known_from_dev"),
        ((3, 10), (3, 20), "test_known_from_train"),
        ((3, 10), (1, 30), "test_known_from_train, validation_known_from_dev"),
        ((None, 10), (None, 10), "test_known_from_train, validation_known_from_dev"),
    ],
    ids=[
        "only in validation",
        "known from test alone",
        "unseen in both",
        "null occurs nowhere",
    ],
)
def test_each_holdout_set_is_checked_against_its_own_training_set(
    table, output, test_ids, validation_ids, failed
):
    ids_by_split = (
        [(1, 10), (1, 10), (2, 20), (None, None)],
        [test_ids] * 2,
        [validation_ids],
    )
    sets = StudySets(
        *(table([(*ids, 4.0, None) for ids in split_ids]) for split_ids in ids_by_split)
    )
    with pytest.raises(RuntimeError, match=f"checks: {failed}$"):
        verify_sets(sets.labelled(), sets, output)


def test_valid_sets_are_verified_with_one_scan_of_training_ids(spark, table, output):
    columns = (
        "id % 50 AS user_id",
        "id % 7 AS movie_id",
        "4D AS rating",
        "id AS rated_at",
    )
    sets = StudySets(
        spark.range(10_000).selectExpr(*columns), table([]), table([(1, 1, 4.0, None)])
    )
    # The other two scans reconcile the source rows with the splits.
    assert (
        measure_io_rows(spark, lambda: verify_sets(sets.labelled(), sets, output))[
            "read"
        ]
        // 10_000
        == 3
    )
    assert [passed for _, passed in collect_rows(output.read("checks"))] == [True] * 3


def test_study_refuses_to_resume_with_changed_inputs_or_seed(
    tmp_path, output, monkeypatch
):
    def raise_error(*_, **__):
        raise OSError("made-up failure")

    monkeypatch.setattr(study, "prepare_study_sets", raise_error)
    files = write_lines(tmp_path / "ratings.dat", ["1::2::3::4"]), write_lines(
        tmp_path / "movies.dat", ["2::A::B"]
    )
    for _ in range(2):
        with pytest.raises(OSError, match="made-up"):
            study.run_study(*files, output)
    with pytest.raises(ValueError, match="seed"):
        study.run_study(*files, output, seed=2)
    os.utime(write_lines(tmp_path / "ratings.dat", ["1::2::5::4"]), (1, 1))
    with pytest.raises(ValueError, match="'ratings'"):
        study.run_study(*files, output)


def test_exploration_report_matches_individual_queries(spark, odd_dir, output):
    catalogue.exploration_report(spark, odd_dir, output.path)
    for query in (
        activity.movie_popularity_histogram,
        activity.user_activity_histogram,
        activity.movie_effect_histogram,
        activity.active_user_mean_histogram,
        activity.rating_year_histogram,
        catalogue.release_year_trend,
    ):
        assert_same_rows(output.read(query.__name__), query(spark, odd_dir))


def test_writes_all_three_analysis_tables(spark, odd_dir, output):
    assert_same_rows(
        preparation.derive_analysis_tables(spark, odd_dir, output.path),
        output.read("by_genre"),
    )
    assert_same_rows(
        output.read("with_year_released"),
        preparation.ratings_with_release_year(spark, odd_dir),
    )
    assert_same_rows(
        output.read("with_year_rated"),
        preparation.ratings_with_year_rated(spark, odd_dir),
    )
