"""Helpers for building a Spark session and reading the configuration that operators depend on."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

_BYTE_SIZE_PATTERN = re.compile(r"(-?\d+)([kmgtp]?)b?")
_BYTE_UNITS = {
    "": 1,
    "k": 1 << 10,
    "m": 1 << 20,
    "g": 1 << 30,
    "t": 1 << 40,
    "p": 1 << 50,
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for multi-step jobs. The library also works with any other session."""
    builder = SparkSession.builder.appName("starcast").config(
        map={**_DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size config value such as ``10MB`` in bytes."""
    number, unit = _BYTE_SIZE_PATTERN.fullmatch(
        spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * _BYTE_UNITS[unit]


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto broadcast join threshold in bytes; negative if automatic broadcasting is disabled."""
    return get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(spark: SparkSession, n_rows: float, rows_per_task: int) -> int:
    """Return a task count rounded up to a multiple of the core count, for work that Spark cannot size by bytes."""
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * max(math.ceil(n_rows / (rows_per_task * n_cores)), 1)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that each can use the cores the others leave idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
