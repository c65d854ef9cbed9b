"""Transaction filters and deduplication helpers shared by marts and reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.settings import COMPLETED
from tallyhouse.sources.schemas import TRANSACTION_COLUMNS


def completed(transactions: DataFrame) -> DataFrame:
    """Return the rows whose status is exactly ``completed``."""
    return transactions.where(f"status = '{COMPLETED}'")


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this supports predicate pushdown."""
    return df.where(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def drop_exact_duplicates(transactions: DataFrame) -> DataFrame:
    """Deduplicate identical transactions. Rows are packed into structs to be copied as bytes, not per decimal field."""
    return (
        transactions.selectExpr(f"struct({', '.join(TRANSACTION_COLUMNS)}) AS row")
        .distinct()
        .select("row.*")
    )


def deduplicate_and_drop_conflicts(transactions: DataFrame) -> DataFrame:
    """Return one row per non-null ``txn_id``, dropping any ID whose rows have conflicting values."""
    row = F.struct(*TRANSACTION_COLUMNS[1:])
    by_id = filter_not_null(transactions, "txn_id").groupBy(
        F.xxhash64("txn_id"), "txn_id"
    )
    return (
        by_id.agg(F.min(row).alias("low"), F.max(row).alias("high"))
        .where("low = high")
        .select("txn_id", "low.*")
    )
