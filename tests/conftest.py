"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import pytest

from starcast.operators.frames import create_small_df
from starcast.session import build_session
from starcast.sources.tables import RATING_SCHEMA
from starcast.storage import Folder
from tests import made_up
from tests.support import NO_BROADCAST, get_data_dir, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a non-UTC time zone, since results must not depend on the session time zone."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def generated_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from rows, using the ratings schema by default."""
    return lambda rows, schema=RATING_SCHEMA: create_small_df(spark, rows, schema)


@pytest.fixture
def output(spark, tmp_path):
    return Folder(spark, str(tmp_path / "output"))


@pytest.fixture(params=["broadcast", "shuffle"])
def each_join_route(request, spark):
    """Run a test twice: with the default settings and with broadcast joins disabled."""
    with session_settings(spark, NO_BROADCAST if request.param == "shuffle" else {}):
        yield
