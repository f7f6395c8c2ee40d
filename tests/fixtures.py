"""Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward_tables
from tests.jobs import JobPool
from tidemark.session import build_session
from tidemark.storage import Folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Queries on small data finish long before the JVM's optimising JIT compiler pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tidemark tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def session_with(spark):
    """Return a factory for separate Spark sessions with config overrides."""

    def make_session(overrides: dict[str, object]) -> SparkSession:
        session = spark.newSession()
        for name, value in overrides.items():
            session.conf.set(name, str(value))
        return session

    return make_session


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, tmp_path)


@pytest.fixture(scope="session")
def data_dirs(spark, tmp_path_factory) -> dict[str, str]:
    """Return the order dataset directories: three realistic sizes, edge cases, and empty."""
    data_root = Path(os.environ["TEST_DATA_DIR"])
    tables = awkward_tables.generate_tables(seed=1)
    empty_tables = {
        name: rows if name == "sync_runs" else [] for name, rows in tables.items()
    }
    return {
        "small": str(data_root / "sf0.001"),
        "medium": str(data_root / "sf0.01"),
        "large": str(data_root / "sf0.1"),
        "awkward": awkward_tables.write(tables, tmp_path_factory.mktemp("awkward")),
        "empty": awkward_tables.write(empty_tables, tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def job_pool(request, spark, data_dirs):
    """Yield a pool that concurrently runs the (`job`, `data`) pairs of a module's selected tests."""
    with JobPool(spark, data_dirs) as pool:
        for test in request.session.items:
            params = test.callspec.params if hasattr(test, "callspec") else {}
            if test.module is request.module and {"job", "data"} <= params.keys():
                pool.start(params["job"], params["data"])
        yield pool
