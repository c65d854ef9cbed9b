"""Helpers for date-partitioned tables."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect a column's distinct dates for partition pruning. The result is small: at most one value per day."""
    return sorted(
        day for (day,) in df.select(F.to_date(column)).dropna().distinct().collect()
    )


def date_in_predicate(column: str, dates: Collection[date]) -> str:
    """Build a SQL predicate that tests whether ``column`` is in ``dates``."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return f"{column} IN ({literals})" if dates else "false"


def date_of(folder: str) -> date:
    """Parse the date from a partition path such as ``.../transaction_date=2025-01-31``."""
    return date.fromisoformat(folder.rpartition("=")[2])
