"""Named data quality queries."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.incremental.change_feed import get_transactions_as_of
from tallyhouse.models.dataset import Dataset
from tallyhouse.models.valuation import VALUED_COLUMNS
from tallyhouse.quality import audits, monitors
from tallyhouse.settings import DEFAULT_RUN_TIME
from tallyhouse.storage.warehouse import Warehouse


def dq_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate user and transaction ids, and whether their rows conflict."""
    data = Dataset(spark, folder)
    duplicate_users_df, duplicate_transactions_df = (
        audits.find_duplicate_keys(data[table].drop("loaded_at"), key_col).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, key_col in (("stg_users", "user_id"), ("stg_transactions", "txn_id"))
    )
    return duplicate_users_df.unionByName(duplicate_transactions_df)


def dq_orphan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return transactions whose user is not in the export, and whether that user is in the snapshot history."""
    data = Dataset(spark, folder)
    transactions_df = data["stg_transactions"].drop("loaded_at")
    return audits.find_orphan_transactions(
        transactions_df, data["stg_users"], data["snapshot_users"]
    )


def dq_rate_defects(spark: SparkSession, folder: str) -> DataFrame:
    """Report candles with duplicate or null keys, open times not aligned to the hour, or invalid prices."""
    return audits.find_rate_defects(Dataset(spark, folder)["stg_rates"])


def dq_snapshot_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Return users whose stored snapshot has multiple open versions, invalid intervals or overlaps."""
    return audits.find_snapshot_defects(Dataset(spark, folder)["snapshot_users"])


def fact_exclusion_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return transactions excluded from the fact table for a missing KYC level, with the reason."""
    data = Dataset(spark, folder)
    return audits.find_fact_exclusions(
        data["stg_transactions"], data["int_user_kyc_history"]
    )


def daily_layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile daily row counts and USD totals across the staging, valuation and fact layers."""
    data = Dataset(spark, folder)
    return monitors.reconcile_layers(
        data["stg_transactions"],
        data["int_transactions_with_usd"],
        data["fct_transactions"],
    )


def source_profile(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Profile volume, nulls, distinct values and freshness for each column of the three raw sources."""
    data = Dataset(spark, folder)
    source_dfs = {
        name: data[name] for name in ("raw_users", "raw_transactions", "raw_rates")
    }
    return monitors.profile_tables(source_dfs, run_time)


def pending_transaction_aging(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the count and total amount of pending transactions by currency and age bucket."""
    data = Dataset(spark, folder)
    transactions_df = get_transactions_as_of(
        data["stg_transactions"], data["transaction_changes"], run_time
    )
    return monitors.summarize_pending_by_age(transactions_df, run_time)


def daily_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each day's transaction count with the same weekday in the previous four weeks."""
    return monitors.detect_volume_anomalies(Dataset(spark, folder)["stg_transactions"])
