"""Append-only change feed of new and corrected transactions, processed in daily batches."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.staging import clean
from tallyhouse.operators.joins import upsert_rows
from tallyhouse.operators.ranking import first_per_key
from tallyhouse.sources.schemas import INPUT_SCHEMAS, TRANSACTION_COLUMNS
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.table import Progress, Table


class Backlog(NamedTuple):
    """A table's pending batches, combined into one.

    ``latest`` holds the latest change per id, ``rejected`` holds changes with a null id, and ``progress`` is the
    metadata committed with them: the message count for each day of the feed.
    """

    latest: DataFrame
    rejected: DataFrame
    progress: Progress


def clean_changes(feed_df: DataFrame) -> DataFrame:
    """Clean the feed with the same rules as staged transactions and add each message's UTC ``arrival_date``."""
    return clean(feed_df, INPUT_SCHEMAS["transaction_changes"]).withColumn(
        "arrival_date", F.to_date("arrived_at")
    )


def get_latest_changes(changes_df: DataFrame) -> DataFrame:
    """Return the latest change for each non-null ``txn_id``. Each change contains the transaction's full new state."""
    return first_per_key(
        changes_df.where("txn_id IS NOT NULL"),
        ["txn_id"],
        "arrived_at DESC, change_id DESC",
    )


def get_transactions_as_of(
    transactions_df: DataFrame, feed_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the staged transactions after upserting the latest change per id that arrived by ``as_of``."""
    latest_df = get_latest_changes(
        clean_changes(feed_df).where(F.col("arrived_at") <= as_of)
    )
    return upsert_rows(
        transactions_df.select(TRANSACTION_COLUMNS),
        latest_df.select(TRANSACTION_COLUMNS),
        ["txn_id"],
    )


def get_backlog(target: Table, feed_df: DataFrame) -> Backlog | None:
    """Return the daily batches not yet applied to the target, or None if it is up to date.

    Applying the batches in order is equivalent to keeping the latest change per id, so they can be applied
    in a single write. A date partition affected by several batches is then rewritten only once.
    """
    batch_sizes = dict(
        sorted(feed_df.groupBy(F.expr("string(to_date(arrived_at))")).count().collect())
    )
    applied_sizes = target.progress.get("batches", {})
    first_day = _find_first_pending_day(batch_sizes, applied_sizes)
    if first_day is None:
        return None
    changes_df = clean_changes(feed_df.where(f"arrived_at >= TIMESTAMP '{first_day}'"))
    batches = dict(
        sorted(
            (
                applied_sizes
                | {day: size for day, size in batch_sizes.items() if day >= first_day}
            ).items()
        )
    )
    latest_df = materialize(get_latest_changes(changes_df), "backlog")
    return Backlog(
        latest_df, changes_df.where("txn_id IS NULL").distinct(), {"batches": batches}
    )


def _find_first_pending_day(
    batch_sizes: dict[str, int], applied_sizes: dict[str, int]
) -> str | None:
    """Find the first day with new messages. Later days are replayed so late data cannot overwrite newer changes."""
    first_day = next(
        (day for day, size in batch_sizes.items() if size > applied_sizes.get(day, 0)),
        None,
    )
    if first_day and (
        missing_days := [
            day
            for day, size in applied_sizes.items()
            if day > first_day and batch_sizes.get(day, 0) < size
        ]
    ):
        raise ValueError(
            f"changes of {first_day} came late, and those of {', '.join(missing_days)} are no longer in the feed"
        )
    return first_day
