"""Named jobs that read landing zone files. Loads write to ``warehouse``, or to a scratch warehouse by default."""

from pyspark.sql import DataFrame, SparkSession
from tallyhouse.sources.csv_exports import load_export, build_load_report
from tallyhouse.sources.inputs import LandingZone
from tallyhouse.sources.rate_files import CSV_EXPORT
from tallyhouse.storage.warehouse import Warehouse


def load_transactions_csv(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Load the transaction CSV files into the typed raw table, quarantining malformed lines."""
    return load_export(
        LandingZone(spark, folder), "transactions", Warehouse(spark, warehouse)
    ).read()


def load_users_csv(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Load the user CSV files into the typed raw table, quarantining malformed lines."""
    return load_export(
        LandingZone(spark, folder), "users", Warehouse(spark, warehouse)
    ).read()


def load_rates_csv(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Load the candle CSV files into the typed raw table, quarantining malformed lines.

    If ``folder`` is a warehouse, read the combined CSV export written by its rates job.
    """
    inputs = LandingZone(spark, Warehouse(spark, folder).exported(CSV_EXPORT))
    return load_export(inputs, "rates", Warehouse(spark, warehouse)).read()


def csv_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count each CSV file's accepted and rejected lines."""
    return build_load_report(LandingZone(spark, folder).csv_lines())
