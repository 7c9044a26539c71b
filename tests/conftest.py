"""Shared Spark session and source data fixtures."""

import os
from pathlib import Path

import pytest

from labelyard.operators.ordered import LARGE_GROUP_SETTING
from labelyard.session import build_session
from labelyard.storage.warehouse import Warehouse
from tests.sources import make_messy_rows, make_baseline_rows, write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session in a time zone far from UTC, to catch jobs that depend on the time zone."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_path_factory.mktemp('derby')}",
    }
    session = build_session("labelyard tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_as_if_huge(spark):
    """A session that forces large-scale query plans and code paths on small inputs."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.shuffle.partitions": "3",
        LARGE_GROUP_SETTING: "5",
    }
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """A realistic source with about 600 jobs."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    """A source with many nulls, ties, duplicates, extreme values and dangling foreign keys."""
    return write_source(tmp_path_factory.mktemp("messy"), **make_messy_rows(seed=1))


@pytest.fixture(scope="session")
def tidy(tmp_path_factory) -> str:
    """A source with the three jobs from `make_baseline_rows`."""
    return write_source(tmp_path_factory.mktemp("tidy"), **make_baseline_rows())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """A source whose tables have no rows."""
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def root(tmp_path) -> Path:
    """The root directory of `store`, which doesn't exist until the first write."""
    return tmp_path / "warehouse"


@pytest.fixture
def store(spark, root) -> Warehouse:
    """A new warehouse."""
    return Warehouse(spark, root)
