"""Daily user extracts: apply them to the snapshot and compute the resulting changes."""

import logging
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.dataset import Dataset
from tallyhouse.models.fact import deduplicate_fact_rows, with_kyc_level
from tallyhouse.models.snapshot import (
    has_run_at_or_after,
    get_snapshot_run_times,
    update_snapshot,
)
from tallyhouse.models.staging import clean
from tallyhouse.operators.joins import diff_rows, join_lookup, null_safe_semi_join
from tallyhouse.operators.sieve import build_bloom_filter, split_by_bloom_filter
from tallyhouse.sources.schemas import INPUT_SCHEMAS, TRANSACTION_COLUMNS
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.upsert import upsert
from tallyhouse.storage.warehouse import AUDIT

log = logging.getLogger(__name__)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def clean_extracts(extracts: DataFrame) -> DataFrame:
    """Clean the extracts with the same rules as staged users."""
    return clean(extracts, INPUT_SCHEMAS["user_extracts"])


def list_export_times(extracts: DataFrame) -> list[datetime]:
    """Return the distinct extract timestamps, oldest first. Collects only one value per extract."""
    rows = extracts.select(F.unix_micros("extract_at")).distinct().collect()
    return sorted(
        _EPOCH + timedelta(microseconds=epoch_micros) for (epoch_micros,) in rows
    )


class CatchUpResult(NamedTuple):
    """Timestamps of the extracts merged in this run and of those that arrived too late to be merged."""

    applied: list[datetime]
    missed: list[datetime]


def catch_up_snapshot(dataset: Dataset) -> CatchUpResult:
    """Merge each extract that is newer than the stored snapshot, oldest first.

    History cannot be backfilled before an existing run. Late-arriving extracts are logged
    and recorded, with their row counts, in ``audit.missed_exports``.
    """
    extracts = clean_extracts(dataset["user_extracts"])
    snapshot = dataset.table("snapshot_users")
    base_df = dataset["snapshot_users"]
    extract_times = list_export_times(extracts)
    applied = []
    for extract_at in extract_times:
        if update_snapshot(
            snapshot,
            extracts.where(F.col("extract_at") == extract_at),
            extract_at,
            base_df,
        ):
            applied.append(extract_at)
    if missed := sorted(set(extract_times) - get_snapshot_run_times(snapshot)):
        log.warning(
            "exports that a later run has overtaken were never applied: %s",
            ", ".join(map(str, missed)),
        )
        row_counts = (
            extracts.where(F.col("extract_at").isin(missed))
            .groupBy("extract_at")
            .count()
        )
        upsert(
            dataset.warehouse.table(AUDIT, "missed_exports", key=["extract_at"]),
            row_counts,
        )
    return CatchUpResult(applied, missed)


def capture_profiles(dataset: Dataset) -> DataFrame | None:
    """Stage and merge the landed users extract. Return affected ``txn_id`` values, or None if already up to date."""
    if has_run_at_or_after(
        dataset.table("snapshot_users"), dataset.parameters.run_time
    ):
        return None
    old_history = dataset["int_user_kyc_history"]
    for model_name in ("stg_users", "snapshot_users", "int_user_kyc_history"):
        dataset.build(model_name)
    return _find_affected_txn_ids(
        dataset["stg_transactions"], old_history, dataset["int_user_kyc_history"]
    )


def diff_extracts(extracts: DataFrame) -> DataFrame:
    """Classify user changes between consecutive extracts as added, removed, updated, stale or silent.

    ``stale`` means ``updated_at`` moved backwards; ``silent`` means the KYC level changed without a new
    ``updated_at``. The snapshot captures neither. Each row is emitted twice, as the new side for its own
    extract and the old side for the next, so a single aggregation covers every comparison.
    """
    extract_times = F.array(*map(F.lit, list_export_times(extracts))).cast(
        "array<timestamp>"
    )
    position = F.array_position(extract_times, F.col("extract_at")).cast("int")
    new_side = F.struct(
        F.when(position > 1, F.col("extract_at")).alias("extract_at"),
        F.lit(True).alias("is_later"),
    )
    old_side = F.struct(
        F.get(extract_times, position).alias("extract_at"),
        F.lit(False).alias("is_later"),
    )
    profile = F.struct("updated_at", "kyc_level")
    pairs = (
        clean_extracts(extracts)
        .select(
            "user_id", "updated_at", "kyc_level", F.inline(F.array(new_side, old_side))
        )
        .dropna(subset=["user_id", "extract_at"])
        .groupBy("extract_at", "user_id")
        .agg(
            _max_when(~F.col("is_later"), profile).alias("old"),
            _max_when(F.col("is_later"), profile).alias("new"),
        )
    )
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.col("new.updated_at") > F.col("old.updated_at"), "updated")
        .when(F.col("new.updated_at") < F.col("old.updated_at"), "stale")
        .when(~F.col("new.kyc_level").eqNullSafe(F.col("old.kyc_level")), "silent")
    )
    return pairs.select("extract_at", "user_id", *_change_columns(change_type)).where(
        "change_type IS NOT NULL"
    )


def compute_fact_restatement(
    transactions: DataFrame, old_history: DataFrame, new_history: DataFrame
) -> DataFrame:
    """Return the fact rows that are added, removed or change KYC level when the history is replaced.

    Neither fact table is built in full: a ``txn_id`` can change only if it has a row at or after the point
    where its user's histories diverge. Deduplication does not depend on USD values, so no rates are needed.
    """
    unioned = old_history.withColumn("is_new", F.lit(False)).unionByName(
        new_history.withColumn("is_new", F.lit(True))
    )
    histories = materialize(unioned, "histories")
    txns = transactions.selectExpr(TRANSACTION_COLUMNS)
    affected_ids = _find_affected_txn_ids(
        txns,
        *(histories.where(side).drop("is_new") for side in ("NOT is_new", "is_new")),
    )
    candidates = null_safe_semi_join(
        txns, materialize(affected_ids.distinct(), "restated-ids"), ["txn_id"]
    )
    deduplicated = deduplicate_fact_rows(
        with_kyc_level(candidates, histories), within=["is_new"]
    )
    fact_row = F.struct(
        "user_id", "created_at", F.col("historical_kyc_level").alias("kyc_level")
    )
    agg_exprs = [
        _max_when(~F.col("is_new"), fact_row).alias("old"),
        _max_when(F.col("is_new"), fact_row).alias("new"),
    ]
    pairs = (
        deduplicated.groupBy("txn_id")
        .agg(*agg_exprs)
        .withColumn("shown", F.coalesce("new", "old"))
    )
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.col("new.kyc_level") != F.col("old.kyc_level"), "relevelled")
    )
    changes = pairs.select(
        "txn_id", "shown.user_id", "shown.created_at", *_change_columns(change_type)
    )
    return changes.where("change_type IS NOT NULL")


def _find_affected_txn_ids(
    transactions: DataFrame, old_history: DataFrame, new_history: DataFrame
) -> DataFrame:
    """Return the ``txn_id`` of each row created at or after the point where its user's histories diverge."""
    versions = [
        df.where("valid_from < valid_to").drop("valid_to", "is_current")
        for df in (old_history, new_history)
    ]
    first_differences = (
        diff_rows(*versions)
        .groupBy("user_id")
        .agg(F.min("valid_from").alias("parted_at"))
    )
    changed_users = materialize(first_differences, "partings")
    candidates = split_by_bloom_filter(
        transactions, build_bloom_filter(changed_users, ["user_id"]), ["user_id"]
    ).caught
    return (
        join_lookup(candidates, changed_users, ["user_id"], "inner")
        .where("created_at >= parted_at")
        .select("txn_id")
    )


def _max_when(condition: Column, value: Column) -> Column:
    """Return the maximum ``value`` over rows matching ``condition``, or null if none match."""
    return F.max(F.when(condition, value))


def _change_columns(change_type: Column) -> list[Column]:
    level_columns = [
        F.col(f"{side}.kyc_level").alias(f"{side}_kyc_level") for side in ("old", "new")
    ]
    return [change_type.alias("change_type"), *level_columns]
