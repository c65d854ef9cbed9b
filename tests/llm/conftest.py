"""Settings and sample tables for the corpus tests."""

import pyarrow.parquet as pq
import pytest

from tests.support.tables import settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="package")
def sample(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="package")
def sample_rows(sample):
    """Return a function that reads a sample table as a list of dictionaries."""
    return lambda name: pq.read_table(f"{sample}/{name}.parquet").to_pylist()
