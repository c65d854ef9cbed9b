"""Named jobs that each build one model and return its materialized table.

Jobs write to ``warehouse``, or to a scratch warehouse if none is given. Upstream models are read
from the warehouse if materialized, and otherwise computed on demand without being written.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.dataset import Dataset
from tallyhouse.settings import DEFAULT_RUN_TIME


def stg_users(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Stage the users export with trimmed IDs and a load timestamp."""
    return (
        Dataset.for_job(spark, folder, warehouse, run_time=run_time)
        .build("stg_users")
        .read()
    )


def stg_transactions(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Stage transactions with trimmed strings, decimal amounts and a load timestamp."""
    return (
        Dataset.for_job(spark, folder, warehouse, run_time=run_time)
        .build("stg_transactions")
        .read()
    )


def stg_rates(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Stage hourly candles with trimmed names, renamed price columns and a load timestamp."""
    return (
        Dataset.for_job(spark, folder, warehouse, run_time=run_time)
        .build("stg_rates")
        .read()
    )


def snapshot_users(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Merge the current users export into the SCD Type 2 history of user profiles."""
    return (
        Dataset.for_job(spark, folder, warehouse, run_time=run_time)
        .build("snapshot_users")
        .read()
    )


def int_usdt_rates(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Build hourly USDT closing prices with the effective rate used for valuation."""
    return Dataset.for_job(spark, folder, warehouse).build("int_usdt_rates").read()


def int_transactions_with_usd(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Enrich each transaction with its estimated USD value and valuation method."""
    return (
        Dataset.for_job(spark, folder, warehouse)
        .build("int_transactions_with_usd")
        .read()
    )


def int_user_kyc_history(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Build each user's numbered KYC versions with their validity intervals."""
    return (
        Dataset.for_job(spark, folder, warehouse).build("int_user_kyc_history").read()
    )


def fct_transactions(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Build the fact table: one row per transaction with USD value, point-in-time KYC level and calendar columns."""
    return Dataset.for_job(spark, folder, warehouse).build("fct_transactions").read()


def dim_users(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Build the user dimension with current KYC level and lifetime KYC and trading metrics."""
    return Dataset.for_job(spark, folder, warehouse).build("dim_users").read()


def agg_daily_transactions(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Aggregate transaction counts and completed USD volume per day and currency pair."""
    return (
        Dataset.for_job(spark, folder, warehouse).build("agg_daily_transactions").read()
    )


def agg_monthly_volume(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Aggregate completed transactions by month: USD volume, count, active users and average size."""
    return Dataset.for_job(spark, folder, warehouse).build("agg_monthly_volume").read()


def transactions_with_historical_kyc(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Build the mart of completed transactions with the user's historical and current KYC levels."""
    return (
        Dataset.for_job(spark, folder, warehouse)
        .build("transactions_with_historical_kyc")
        .read()
    )
