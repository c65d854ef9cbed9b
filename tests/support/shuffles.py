"""Helpers for detecting writes that trigger a full-table shuffle."""

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter

from tests.support.tables import make_candle, settings, make_transaction, version

TRANSACTION_COUNT = 3000


def make_high_volume_tables() -> dict[str, list[tuple]]:
    """Build input tables with ``TRANSACTION_COUNT`` transactions across 31 users and three days."""
    users = [f"u{n}" for n in range(31)]
    return {
        "raw_transactions": [
            make_transaction(f"t{n}", f"2025-01-0{n % 3 + 1}", users[n % 31])
            for n in range(TRANSACTION_COUNT)
        ],
        "raw_rates": [make_candle("AAA", "2025-01-01", 2)],
        "raw_users": [(user, 1, "2024-01-01", "2024-01-01") for user in users],
        "user_snapshots": [version(user, 1, "2024-01-01") for user in users],
    }


def get_executed_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the final physical plan of a DataFrame that has already been collected."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue().partition("== Initial Plan ==")[0]


@contextmanager
def large_shuffles(spark) -> Iterator[list[str]]:
    """Disable auto-broadcast joins and record each write's path once per shuffle of over ``TRANSACTION_COUNT / 2`` rows."""
    original_write = DataFrameWriter.parquet
    dfs_by_path = {}
    shuffled_paths = []

    def collect_and_write(writer: DataFrameWriter, path: str, **options) -> None:
        dfs_by_path[path] = writer._df.select("*")
        dfs_by_path[path].collect()
        original_write(writer, path, **options)

    no_broadcast = settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with no_broadcast, patch.object(DataFrameWriter, "parquet", collect_and_write):
        yield shuffled_paths
    for path, df in dfs_by_path.items():
        row_counts = re.findall(
            r"ShuffleQueryStage .*rowCount=([\d.E+]+)",
            get_executed_plan(df, "formatted"),
        )
        shuffled_paths += [
            path for count in row_counts if float(count) > TRANSACTION_COUNT / 2
        ]
