"""Shared test fixtures."""

import os
import uuid
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallymill.session import ROWS_PER_TASK, build_session, session_settings

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local session in a time zone with DST, to expose time-zone-dependent results."""
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "2g",
        "spark.executorEnv.PYTHONPATH": os.path.join(
            os.path.dirname(__file__), "workers"
        ),
        "spark.python.daemon.module": "warm_daemon",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(temp_dir / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force small inputs through the large-input code paths: no broadcast joins, many tasks."""
    settings = {
        ROWS_PER_TASK: "20",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(params=["small", "large"])
def either_path(request) -> None:
    """Run a test on both the small-input and large-input code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(params=["128m", "1"], ids=["whole", "divided"])
def any_split_size(request, spark) -> Iterator[None]:
    """Run a test with unsplit files, and again with one-byte input splits."""
    settings = {
        "spark.sql.files.maxPartitionBytes": request.param,
        "spark.sql.files.maxPartitionNum": "8",
    }
    with session_settings(spark, settings):
        yield
