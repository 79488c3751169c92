"""Tests for the checkpoint directory, table stores and the CLI."""

from __future__ import annotations
from pathlib import Path
from types import SimpleNamespace

import pytest

from starcast import cli, storage
from starcast.storage import SHARED_FOLDER_SETTING, Folder, get_checkpoint_dir
from tests.support import assert_same_rows, write_lines


def make_fake_cluster_session(settings: dict[str, str]) -> SimpleNamespace:
    """Return a fake SparkSession with a YARN master and the given settings."""
    dirs = [None]
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session({SHARED_FOLDER_SETTING: "hdfs:///shared"})
    assert (
        get_checkpoint_dir(session)
        == session.sparkContext.getCheckpointDir()
        == "hdfs:///shared"
    )
    assert Folder.fresh(session, "job").path.startswith("hdfs:///shared/job-")


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_checkpoint_dir(make_fake_cluster_session({}))


def test_fill_once_reruns_after_failure_and_skips_after_success(spark, output):
    with pytest.raises(ZeroDivisionError):
        output.fill_once(lambda store: store.write("rows", spark.range(5)).count() / 0)
    output.fill_once(lambda store: store.write("rows", spark.range(2)))
    output.fill_once(lambda store: store.write("rows", spark.range(9)))
    assert_same_rows(output.read("rows"), [(0,), (1,)])


def test_write_refuses_to_overwrite_non_table_directory(spark, tmp_path):
    (tmp_path / "ratings").mkdir()
    (tmp_path / "ratings" / "input.dat").write_text("keep")
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).write("ratings", spark.range(1))
    assert (tmp_path / "ratings" / "input.dat").read_text() == "keep"


def test_failed_rerun_leaves_existing_tables_intact(spark, output):
    output.write_all({"first": spark.range(10), "second": spark.range(3)})
    failing_df = spark.range(100).selectExpr(
        "if(id < 90, id, raise_error('made-up failure')) AS id"
    )
    with pytest.raises(Exception, match="made-up failure"):
        output.write_all(
            {"first": spark.range(1), "second": failing_df, "third": spark.range(1)}
        )
    assert [output.read(name).count() for name in ("first", "second")] == [10, 3]
    assert not (output / "third").exists() and not list(
        Path(output.path, "_unfinished").glob("*/first")
    )


def test_superseded_table_is_deleted_only_by_the_run_that_wrote_it(
    spark, output, monkeypatch
):
    output.write("rows", spark.range(1))
    monkeypatch.setattr(storage, "_this_run", "later")
    output.write("rows", spark.range(2))
    assert output.write("rows", spark.range(3)).count() == 3
    assert [
        spark.read.parquet(str(path)).count()
        for path in Path(output.path, "_superseded").iterdir()
    ] == [1]


def test_cli_lists_every_query_with_description(capsys):
    cli.main(["list"])
    listing = capsys.readouterr().out.splitlines()
    assert len(listing) == len(cli.all_queries()) and not any(
        line.endswith("None") for line in listing
    )


def test_cli_runs_query_and_writes_result(spark, generated_dir, output, capsys):
    cli.main(
        [
            "query",
            "activity.rating_distribution",
            generated_dir,
            "--output",
            output.path,
        ]
    )
    assert "place" in capsys.readouterr().out
    assert output.read("result").columns == ["rating", "n", "place"]


def test_cli_ingests_archive(spark, tmp_path, output):
    ratings_path = write_lines(tmp_path / "ratings.dat", ["1::2::3::4"])
    movies_path = write_lines(tmp_path / "movies.dat", ["2::Title::Spy"])
    cli.main(["ingest", ratings_path, movies_path, output.path])
    assert_same_rows(output.read("ratings"), [(1, 2, 3.0, 4, "Title", "Spy")])


def test_cli_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "no.such_query", "anywhere"])
    assert "there is no query" in capsys.readouterr().err
