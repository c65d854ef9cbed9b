"""Repair the stored KYC snapshot, which cannot be restored by a rebuild."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.incremental.update import refresh_stale
from tallyhouse.models.dataset import Dataset
from tallyhouse.operators.timeline import Timelines, following
from tallyhouse.sources.schemas import USER_SNAPSHOTS_SCHEMA
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.warehouse import QUARANTINE

KEPT = "kept"
SHORTENED = "shortened"
SUPERSEDED = "superseded"
INVALID = "invalid"


def classify_versions(history_df: DataFrame) -> DataFrame:
    """Add ``repaired_valid_to`` and ``verdict`` to every snapshot row.

    A row is ``invalid`` if its user or start is null, or it ends before it starts. Valid rows are deduplicated by
    user and start: the latest loaded is retained, with ties going to the greatest values, and the rest are ``superseded``.
    A retained row that overlaps the next is ``shortened`` to that row's start, otherwise ``kept``. Gaps are not filled.
    """
    start = F.col("snapshot_valid_from")
    end = F.col("snapshot_valid_to")
    is_valid = (
        F.col("user_id").isNotNull()
        & start.isNotNull()
        & (end.isNull() | (start <= end))
    )

    # The retained row sorts last among its duplicates, so the following row has the next retained version's start.
    sort_cols = [
        "snapshot_valid_from",
        "loaded_at",
        "kyc_level",
        "updated_at",
        "created_at",
        end.asc_nulls_last(),
    ]
    timelines = Timelines.of(history_df.where(is_valid), ["user_id"], sort_cols)
    valid_df = timelines.measure(next_start=following("snapshot_valid_from")).rows()
    is_retained = ~start.eqNullSafe(F.col("next_start"))
    repaired_end = F.least(end, "next_start")
    verdict = (
        F.when(~is_retained, SUPERSEDED)
        .when(repaired_end.eqNullSafe(end), KEPT)
        .otherwise(SHORTENED)
    )
    classified_df = valid_df.withColumns(
        {"repaired_valid_to": F.when(is_retained, repaired_end), "verdict": verdict}
    ).drop("next_start")
    return classified_df.unionByName(
        history_df.where(~is_valid).withColumn("verdict", F.lit(INVALID)),
        allowMissingColumns=True,
    )


def repair_snapshot(dataset: Dataset) -> DataFrame:
    """Overwrite the snapshot with its retained versions, refresh stale tables and return all classified rows.

    The originals of removed and shortened rows are appended to ``quarantine.snapshot_versions`` first, so none
    are lost if the job is interrupted. A snapshot with no defects is left unchanged.
    """
    snapshot = dataset.table("snapshot_users")
    quarantine = dataset.warehouse.table(QUARANTINE, "snapshot_versions")
    classified_df = materialize(
        classify_versions(dataset["snapshot_users"]), "verdicts"
    )
    defects_df = classified_df.where(F.col("verdict") != KEPT)
    if not (snapshot.exists() and defects_df.isEmpty()):
        if quarantine.progress.get("snapshot_version") != snapshot.version:
            quarantine.append(defects_df, {"snapshot_version": snapshot.version})
        retained_df = classified_df.where(F.col("verdict").isin(KEPT, SHORTENED))
        repaired_df = retained_df.withColumn(
            "snapshot_valid_to", F.col("repaired_valid_to")
        ).select(USER_SNAPSHOTS_SCHEMA.names)
        snapshot.replace(repaired_df, snapshot.progress)
    refresh_stale(dataset)
    return classified_df
