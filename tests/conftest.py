"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from mainsight.session import build_session
from mainsight.sources.store import Store
from mainsight.sources.warehouse import Warehouse
from tests.builders import write_warehouse
from tests.networks import make_dirty_networks
from tests.recorder import PlanRecorder

# The tests run thousands of tiny jobs, which are faster with only the JVM's C1 JIT compiler.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a local session in a time zone with daylight saving, to expose time zone bugs."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.session.timeZone": "Europe/Amsterdam",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    with build_session("local[*]", settings) as session:
        yield session


@pytest.fixture(scope="session")
def shuffling(spark: SparkSession) -> SparkSession:
    """Create a session with auto-broadcast disabled, to get the plans used for very large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Bloom filters are bounded in size but merged in a single task, which would fail the plan check.
    session.conf.set("spark.sql.optimizer.runtime.bloomFilter.enabled", "false")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the `sf0.001`, `sf0.01` and `sf0.1` sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Warehouse:
    """Create a small warehouse of dirty data and edge cases."""
    return write_warehouse(spark, tmp_path_factory.mktemp("odd"), make_dirty_networks())


@pytest.fixture(scope="session")
def plans(spark: SparkSession) -> Iterator[PlanRecorder]:
    """Provide a recorder that captures the physical plans of executed queries and writes."""
    with pytest.MonkeyPatch.context() as patch:
        yield PlanRecorder(spark, patch)


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    """Create an empty output store in a temporary directory."""
    return Store(spark, str(tmp_path / "output"))
