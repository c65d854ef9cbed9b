"""Upsert into a stored table by rewriting the affected date partitions."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.operators.sieve import bloom_anti_join
from tallyhouse.storage.table import Progress, Table


def upsert(
    table: Table,
    rows: DataFrame,
    dates: Collection[date] | None = None,
    progress: Progress | None = None,
    instead_of: DataFrame | None = None,
) -> None:
    """Upsert ``rows``, replacing all existing rows with matching keys. Key comparison is null-safe.

    ``dates`` lists the partitions that gain or lose rows; no others are read or written. If omitted, the
    whole table is rewritten, which suits small tables. If ``instead_of`` is given, the rows removed are
    those that match it on its columns, so a key without a replacement row is deleted.
    """
    if not table.exists():
        table.replace(rows, progress)
        return
    delete_keys = rows.select(table.key) if instead_of is None else instead_of
    existing = table.read() if dates is None else table.read_dates(dates)
    retained = bloom_anti_join(existing, delete_keys, delete_keys.columns)
    table.rewrite(retained.passed, retained.caught.unionByName(rows), dates, progress)
