"""Helpers for writing Parquet files."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType

# Like monetary amounts, these values rarely repeat. Parquet would build a dictionary only to discard it.
_HIGH_CARDINALITY_COLUMNS = ("txn_id", "created_at")


def rebalance_by_date(df: DataFrame, date_column: str) -> DataFrame:
    """Rebalance so that a small date partition goes to one task and file, and a large one is split across many."""
    return df.hint("rebalance", date_column)


def write_parquet(
    df: DataFrame,
    location: str,
    partition_by: str | None = None,
    skip_rebalance: bool = False,
) -> None:
    """Write ``df`` to a new folder. Set ``skip_rebalance`` to avoid a shuffle if it is already clustered by date."""
    plain_columns = [
        f.name
        for f in df.schema
        if f.name in _HIGH_CARDINALITY_COLUMNS or isinstance(f.dataType, DecimalType)
    ]
    if partition_by and not skip_rebalance:
        df = rebalance_by_date(df, partition_by)
    writer = df.write.options(
        **{f"parquet.enable.dictionary#{name}": False for name in plain_columns}
    )
    writer.parquet(location, partitionBy=partition_by, compression="zstd")
