"""Shared fixtures for the Spark session and sample tables."""

import os
import time
from pathlib import Path

import pytest

from tallyhouse.session import create_session
from tallyhouse.storage.warehouse import Warehouse
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.tables import write_landing_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Collected timestamps are converted to the Python process's time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = create_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """The directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    """A landing directory containing the edge-case tables."""
    return write_landing_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """An empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))
