"""Shared fixtures for the Spark session, test data directories and large-data code paths."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from segmill import limits
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "3g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, spark):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session", params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def large_data_routes(monkeypatch):
    """Lower the size limits so a few hundred rows trigger salting, range partitioning, blocking and contraction."""
    overrides = {
        "SINGLE_PARTITION_ROWS": 0,
        "BROADCAST_VALUES": 0,
        "TASK_ROWS": 60,
        "WINDOW_ROWS": 60,
        "BLOCK_POINTS": 24,
        "MATRIX_GROUPS": 60,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(limits, name, value)


@pytest.fixture(params=["small", "large"])
def either_route(request):
    if request.param == "large":
        request.getfixturevalue("large_data_routes")
