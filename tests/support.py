"""Helpers shared by the tests."""

from __future__ import annotations

import io
import json
import math
import os
import re
import tempfile
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_data_dir(name: str) -> str:
    """Return the path of a generated dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override Spark session settings for the duration of a ``with`` block."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for file in Path(data_dir).glob("*.parquet"):
            if file.stem in query:
                conn.execute(
                    f"CREATE VIEW {file.stem} AS SELECT * FROM read_parquet('{file}')"
                )
        return conn.sql(query).to_arrow_table()


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as plain tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def is_finite(value: float | None) -> bool:
    """Return whether a value is a finite number."""
    return value is not None and math.isfinite(value)


def usable(rows: Iterable[tuple]) -> list[tuple]:
    """Filter ``(user_id, movie_id, rating, ...)`` rows to those with non-null IDs and a finite rating."""
    return [
        row
        for row in rows
        if row[0] is not None and row[1] is not None and is_finite(row[2])
    ]


def collect_factors(df: DataFrame) -> dict[int, np.ndarray]:
    """Collect an ``(id, n, factors)`` DataFrame into a mapping from ID to factor vector."""
    return {entity_id: np.array(factors) for entity_id, _, factors in collect_rows(df)}


def solve_ridge_per_id(
    ratings,
    fixed_factors: dict,
    penalty: float,
    prior: float = 0.0,
    prior_mean: float = 0.0,
) -> list[tuple]:
    """Solve one ridge regression per ID from ``(id, other_id, rating)`` rows and return ``(id, n, factors)`` rows."""
    samples_by_id = defaultdict(list)
    for entity_id, other_id, rating in ratings:
        samples_by_id[entity_id].append((fixed_factors[other_id], rating))
    solutions = []
    for entity_id, samples in samples_by_id.items():
        x, y = map(np.array, zip(*samples))
        regularizer = (prior + penalty * len(y)) * np.eye(x.shape[1])
        solutions.append(
            (
                entity_id,
                len(y),
                np.linalg.solve(
                    x.T @ x + regularizer, x.T @ y + prior_mean * regularizer[0]
                ).tolist(),
            )
        )
    return solutions


def write_lines(path: Path, lines: Iterable[str]) -> str:
    """Write a UTF-8 text file and return its path."""
    path.write_text("".join(f"{line}\n" for line in lines), "utf-8")
    return str(path)


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``df.explain`` as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode=mode)
    return buffer.getvalue()


def measure_io_rows(spark: SparkSession, action: Callable[[], object]) -> Counter:
    """Run an action and return its record counts from the Spark event log.

    The keys are ``read`` (file input), ``sent`` (shuffle write) and ``fetched`` (shuffle read).
    """
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        attempt_id = jvm.scala.Option.empty()
        uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", attempt_id, uri, conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    return Counter(
        read=sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics),
        sent=sum(
            metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            for metrics in task_metrics
        ),
        fetched=sum(
            metrics["Shuffle Read Metrics"]["Total Records Read"]
            for metrics in task_metrics
        ),
    )


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        df.withColumn("_partition", F.spark_partition_id())
        .toArrow()["_partition"]
        .to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance=1e-8,
):
    """Assert that the rows match, including duplicates, ignoring order and comparing floats within ``tolerance``."""
    actual, expected = (
        sorted(
            map(tuple, collect_rows(rows) if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows where {len(expected)} are expected"
    for left, right in zip(actual, expected):
        assert left == right or _is_close(
            left, right, tolerance
        ), f"{left} where {right} is expected"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result.

    Also check that its plan has no Cartesian products, nested loop joins or row-at-a-time Python UDFs.
    """
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_query_plan(df)
    )
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def assign_quartile_bands(ratings: list[float]) -> list[int]:
    """Return the quartile band index of each rating."""
    boundaries = np.unique(np.quantile(ratings, [0, 0.25, 0.5, 0.75, 1]))[1:-1]
    return np.searchsorted(boundaries, ratings, side="left").tolist()


def assert_stratified_holdout(ratings: list[float], sample_mask: list[bool]) -> None:
    """Assert that exactly ``ceil(n / 10)`` of the ``n`` ratings in each quartile band are sampled."""
    bands = assign_quartile_bands(ratings)
    sample_counts = Counter(
        band for band, is_sampled in zip(bands, sample_mask) if is_sampled
    )
    assert sample_counts == {
        band: math.ceil(n / 10) for band, n in Counter(bands).items()
    }


def assert_valid_split(rows: list) -> None:
    """Assert that the validation and test samples have the exact stratified sizes.

    A row must be held out if and only if it is sampled and its user and movie both appear in the unsampled rows.
    """
    assert not any(row.drawn_second for row in rows if row.split == "validation")
    for flag_col, split_name in (
        ("drawn_first", "validation"),
        ("drawn_second", "test"),
    ):
        assert_stratified_holdout(
            [row.rating for row in rows], [row[flag_col] for row in rows]
        )
        users, movies = (
            {row[key] for row in rows if not row[flag_col]}
            for key in ("user_id", "movie_id")
        )
        for row in rows:
            assert (row.split == split_name) == (
                row[flag_col] and row.user_id in users and row.movie_id in movies
            )
        rows = [row for row in rows if row.split != split_name]
    assert {row.split for row in rows} == {"train"}


def _sort_key(row: Sequence) -> tuple:
    """Sort by exact values before floats, so that rounding error cannot reorder rows that differ elsewhere."""
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    floats = [value for value in row if isinstance(value, float)]
    return exact_values, [
        (True, 0) if math.isnan(value) else (False, round(value, 6)) for value in floats
    ]


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        return len(left) == len(right) and all(
            _is_close(*pair, tolerance) for pair in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, (float, int)):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance) or (
            left != left and right != right
        )
    return left == right
