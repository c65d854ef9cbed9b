"""Apply the change feed to stored transactions.

A backlog and its progress metadata are committed atomically, so each job can be interrupted at any
point and restarted. Rebuilding a table from a newer export resets its progress, so the entire feed
is replayed.
"""

from pyspark.sql import DataFrame

from tallyhouse.incremental.change_feed import Backlog, get_backlog
from tallyhouse.models.dataset import Dataset
from tallyhouse.models.staging import clean, stage_transactions
from tallyhouse.operators.joins import null_safe_semi_join
from tallyhouse.sources.schemas import TRANSACTION_COLUMNS, TRANSACTIONS_SCHEMA
from tallyhouse.storage.dates import collect_distinct_dates
from tallyhouse.storage.table import Table
from tallyhouse.storage.upsert import upsert
from tallyhouse.storage.warehouse import QUARANTINE, STAGING

# Partition date for current transactions. Rows with a null timestamp also need a partition and default to 1970-01-01.
PARTITION_COLUMN = "filed_under"
_PARTITION_DATE_EXPR = (
    f"coalesce(to_date(created_at), DATE '1970-01-01') AS {PARTITION_COLUMN}"
)


def upsert_transactions(data: Dataset) -> Table:
    """Maintain ``staging.current_transactions`` by upserting the latest change per id into the latest export.

    Only the old and new date partitions of changed transactions are rewritten.
    """
    target = data.warehouse.table(
        STAGING, "current_transactions", PARTITION_COLUMN, key=["txn_id"]
    )
    export = data.delivery("raw_transactions")
    if target.progress.get("export") != export:
        source_df = clean(data["raw_transactions"], TRANSACTIONS_SCHEMA)
        target.replace(
            source_df.selectExpr(
                "*", "bigint(NULL) AS last_change_id", _PARTITION_DATE_EXPR
            ),
            {"export": export},
        )
    if backlog := _quarantine_and_get_backlog(data, target):
        source_df = backlog.latest.selectExpr(
            *TRANSACTION_COLUMNS, "change_id AS last_change_id", _PARTITION_DATE_EXPR
        )
        old_and_new_df = null_safe_semi_join(
            target.read(), source_df, target.key
        ).unionByName(source_df)
        upsert(
            target,
            source_df,
            collect_distinct_dates(old_and_new_df, PARTITION_COLUMN),
            backlog.progress,
        )
    return target


def merge_changes(data: Dataset) -> DataFrame | None:
    """Upsert the latest changes into the staged transactions, as a step for ``update_warehouse``.

    When the fact table is refreshed, a transaction that no longer matches a KYC level is deleted, and
    one with a corrected timestamp moves to its new date partition.
    """
    staging_table = data.stored("stg_transactions")
    backlog = _quarantine_and_get_backlog(data, staging_table)
    if backlog is None:
        return None
    updates_df = stage_transactions(backlog.latest, data.parameters.run_time)
    changed_ids_df = backlog.latest.select("txn_id")
    upsert(
        staging_table, updates_df, progress=backlog.progress, instead_of=changed_ids_df
    )
    return changed_ids_df


def _quarantine_and_get_backlog(data: Dataset, target: Table) -> Backlog | None:
    """Write pending changes with a null ``txn_id`` to ``quarantine.transaction_changes`` and return the backlog."""
    backlog = get_backlog(target, data["transaction_changes"])
    if backlog:
        upsert(
            data.warehouse.table(QUARANTINE, "transaction_changes", key=["change_id"]),
            backlog.rejected,
        )
    return backlog
