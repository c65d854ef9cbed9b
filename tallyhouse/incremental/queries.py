"""Named jobs for late-arriving and corrected data.

The jobs update the warehouse at ``warehouse``, or a scratch warehouse by default. They first build any
missing prerequisite tables, and keep all other existing tables in sync.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.incremental import repair, transactions, users
from tallyhouse.incremental.update import (
    FACT_AND_SOURCES,
    refresh_stale,
    update_warehouse,
)
from tallyhouse.models.catalog import MODELS, SNAPSHOT
from tallyhouse.models.dataset import Dataset
from tallyhouse.models.kyc_history import kyc_history
from tallyhouse.models.snapshot import merge_snapshot
from tallyhouse.models.staging import stage_users
from tallyhouse.settings import DEFAULT_RUN_TIME
from tallyhouse.sources.inputs import LandingZone
from tallyhouse.storage.scratch import materialize


def transactions_upsert(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert the change feed's daily batches into the staged transactions and return the result."""
    current_table = transactions.upsert_transactions(
        Dataset.for_job(spark, input_dir, warehouse)
    )
    return current_table.read().drop(transactions.PARTITION_COLUMN)


def fct_incremental_merge(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Merge the change feed's daily batches into the fact table and return the result."""
    dataset = Dataset.for_job(spark, input_dir, warehouse)
    update_warehouse(dataset, transactions.merge_changes)
    return dataset["fct_transactions"]


def snapshot_catch_up(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Apply the backlog of daily exports and return the SCD Type 2 history of user profiles."""
    dataset = Dataset.for_job(spark, input_dir, warehouse)
    users.catch_up_snapshot(dataset)
    refresh_stale(dataset)
    return dataset["snapshot_users"]


def snapshot_repair(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Repair the stored KYC snapshot and return every original row with its verdict and repaired end time."""
    return repair.repair_snapshot(Dataset.for_job(spark, input_dir, warehouse))


def kyc_fact_restatement(
    spark: SparkSession,
    input_dir: str,
    warehouse: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Preview the fact table inserts, deletes and KYC level changes from snapshotting the landed users export."""
    dataset = Dataset.for_job(spark, input_dir, warehouse)
    export_df = stage_users(dataset["raw_users"], run_time)
    merged_df = materialize(
        merge_snapshot(dataset["snapshot_users"], export_df, run_time), "snapshot"
    )
    return users.compute_fact_restatement(
        dataset["stg_transactions"],
        dataset["int_user_kyc_history"],
        kyc_history(merged_df),
    )


def user_extract_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive a user change log from consecutive full exports."""
    return users.diff_extracts(LandingZone(spark, input_dir).table("user_extracts"))
