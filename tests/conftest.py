"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from kerbline.operators import containment, ranking, sampling
from kerbline.session import build_session, overridden
from kerbline.sources.tables import INPUT_SCHEMAS
from kerbline.sources.warehouse import Warehouse
from tests.awkward_city import generate_edge_case_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local Spark session in a time zone with daylight saving. Results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -XX:MetaspaceSize=1g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """A sample dataset of 10,000 crashes with their persons, exports, amendments and prediction log."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir():
    """A dataset ten times the size of the sample, for the few tests that need more data."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """A small synthetic dataset with frequent edge cases."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """A dataset in which every input table is empty."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in INPUT_SCHEMAS}
    )


@pytest.fixture(scope="module")
def selected_jobs(request):
    """The distinct ``job`` parameters of the module's selected tests, in run order."""
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "job" in item.fixturenames
    ]
    return list(dict.fromkeys(test.callspec.params["job"] for test in tests))


@pytest.fixture
def warehouse(spark, tmp_path):
    """A warehouse backed by an empty output directory."""
    return Warehouse(spark, str(tmp_path / "output"))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-table code paths by disabling broadcasts and single-task sorts."""
    monkeypatch.setattr(containment, "MAX_BROADCAST_EDGES", -1)
    monkeypatch.setattr(ranking, "MAX_WINDOW_ROWS", 0)
    monkeypatch.setattr(sampling, "MAX_ROWS_TO_SORT", 0)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
