"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import DOC_SCHEMA
from tests.support import session_settings

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "row",
    "label",
    "score",
    "rank",
    "start",
    "length",
    "component",
    "kept",
    "vector",
    "_n",
    "_key",
)


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def frame(table):
    """Return a DataFrame factory (document schema by default) that adds extra columns to expose name collisions."""
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("x"))
    return (
        lambda rows, schema=DOC_SCHEMA: table(rows, schema)
        .coalesce(3)
        .withColumns(extra_columns)
    )
