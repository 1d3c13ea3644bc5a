"""Shared fixtures: a local Spark session and the test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward_tables
from tests.support import append_to_tables
from tickerloom.runtime import HOT_KEY_ROWS_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    # Use a large UTC offset so that tests fail if a result depends on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Force the large-data code paths on small tables: many tasks, hot key splitting and no auto broadcast joins."""
    configure(HOT_KEY_ROWS_SETTING, 10)
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1kb")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return append_to_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.build_edge_case_tables()
    )


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Parametrize over the sample tables (default code paths) and the edge-case tables (large-data code paths)."""
    if request.param == "sample":
        return str(request.getfixturevalue("sample_data") / "sf0.01")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("awkward_data")
