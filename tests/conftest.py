import os
from pathlib import Path

import pytest

from farelake.session import build_session, defaulting_to
from farelake.sources.folders import Folder
from tests.odd_snapshot import write_edge_case_snapshot

# The tests run thousands of tiny jobs, so code compilation and process startup dominate the runtime.
FAST_STARTUP_CONF = {
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Djdk.lang.Process.launchMechanism=vfork"
    ),
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark():
    """A SparkSession in a time zone far from UTC, so that every test also checks time zone independence."""
    conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    session = build_session("farelake tests", conf | FAST_STARTUP_CONF)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_snapshot(tmp_path_factory.mktemp("odd_snapshot"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def snapshot_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    """An empty directory treated as user-provided: jobs may write to it but not delete from it."""
    return Folder(spark, str(tmp_path))


@pytest.fixture
def scratch(folder) -> Folder:
    """An empty scratch directory in which jobs may also delete date partitions."""
    return folder.new_scratch()


@pytest.fixture
def as_if_large(spark):
    """Disable shuffle partition coalescing and automatic broadcast joins to simulate large inputs."""
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with defaulting_to(spark, conf):
        yield
