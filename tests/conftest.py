"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from dialwright.operators.skew import BROADCAST_SETTING, HOT_GROUP_SETTING
from dialwright.session import build_session
from tests import awkward
from tests.tables import write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a small local session in a DST time zone, to verify results are zone-independent."""
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a directory of small tables with many nulls, ties, duplicates and boundary values."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for export, rows in awkward.generate_tables():
        write_export(data_dir, export, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a directory of tables that are all empty except for the commission plans."""
    data_dir = tmp_path_factory.mktemp("empty")
    for export, rows in awkward.generate_tables():
        write_export(data_dir, export, rows if export.name == "comp_plans" else [])
    return str(data_dir)


@pytest.fixture
def everything_is_large(spark: SparkSession) -> Iterator[None]:
    """Lower the size thresholds so small tables exercise the code paths for large, skewed data."""
    overrides = {
        HOT_GROUP_SETTING: "3",
        BROADCAST_SETTING: "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


@pytest.fixture
def split_bytes(spark: SparkSession) -> Iterator[Callable[[int], None]]:
    """Yield a function that sets the maximum input split size in bytes."""
    yield lambda size: spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture
def plans_run(spark: SparkSession) -> Callable[[], list[str]]:
    """Return a function that lists the formatted physical plans the test has executed so far."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_executions(count: int) -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList(
            max(status_store.executionsCount() - count, 0), count
        )
        return [executions.apply(i) for i in range(executions.size())]

    baseline_id = max(
        (execution.executionId() for execution in get_recent_executions(1)), default=-1
    )
    return lambda: [
        e.physicalPlanDescription()
        for e in get_recent_executions(200)
        if e.executionId() > baseline_id
    ]


@pytest.fixture(params=["small", "large"])
def either_size(request: pytest.FixtureRequest) -> None:
    """Run a test with the default thresholds, and again with ``everything_is_large``."""
    if request.param == "large":
        request.getfixturevalue("everything_is_large")
