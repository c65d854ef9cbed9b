"""SCD Type 2 snapshot of user profiles: the only table that cannot be rebuilt from the current inputs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.schemas import USER_SNAPSHOTS_SCHEMA, USERS_SCHEMA
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.table import Table

# Duplicate users in an export resolve to the max of this struct: latest update first, then highest KYC level.
_PROFILE_STRUCT = "struct(updated_at, kyc_level, created_at)"


def get_latest_profiles(users: DataFrame) -> DataFrame:
    """Deduplicate a staged export to the latest profile per non-null user ID, as the snapshot would."""
    latest = (
        users.where("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(F.expr(f"max({_PROFILE_STRUCT}) AS profile"))
    )
    return latest.select("user_id", "profile.*")


def merge_snapshot(
    history: DataFrame, users: DataFrame, run_time: datetime
) -> DataFrame:
    """Merge a full, staged users export into the snapshot history and return the result.

    An open version is closed at the profile's ``updated_at`` if that is strictly later than its start,
    or at ``run_time`` if the user is missing from the export. Every exported user left without an
    open version gets a new one, including a deleted user who reappears with an unchanged profile.
    The merge is idempotent.

    A single aggregation compares the export with the open versions. Only the few changed users are
    materialized and joined back, and closed versions are never shuffled.
    """
    run_time_sql = f"TIMESTAMP '{run_time.isoformat()}'"
    open_versions = history.where("snapshot_valid_to IS NULL")
    changes = materialize(_find_changed_users(open_versions, users), "profile-changes")

    close_candidates = changes.selectExpr(
        "user_id", "is_gone", "updated_at AS edited_at"
    )
    valid_to_sql = f"CASE WHEN is_gone OR user_id IS NULL THEN {run_time_sql} WHEN edited_at > snapshot_valid_from THEN edited_at END"
    updated_versions = join_lookup(
        open_versions, close_candidates, ["user_id"]
    ).withColumn("snapshot_valid_to", F.expr(valid_to_sql))

    validity_exprs = [
        "updated_at AS snapshot_valid_from",
        "timestamp(NULL) AS snapshot_valid_to",
    ]
    new_versions = changes.where("needs_version").selectExpr(
        *USERS_SCHEMA.names, f"{run_time_sql} AS loaded_at", *validity_exprs
    )
    closed_versions = history.where("snapshot_valid_to IS NOT NULL")
    return closed_versions.unionByName(
        updated_versions.drop("is_gone", "edited_at")
    ).unionByName(new_versions)


def _find_changed_users(open_versions: DataFrame, users: DataFrame) -> DataFrame:
    """Return users with a version to close or open, with their exported profile, ``is_gone`` and ``needs_version``."""
    incoming = users.selectExpr(
        "user_id", f"{_PROFILE_STRUCT} AS profile", "NULL AS start"
    )
    existing = open_versions.selectExpr(
        "user_id", "NULL AS profile", "snapshot_valid_from AS start"
    )
    agg_exprs = [
        "max(profile) AS profile",
        "count_if(profile IS NULL) AS open_versions",
        "count_if(profile IS NULL AND start IS NULL) AS undated",
        "min(start) AS first_start",
        "max(start) AS last_start",
    ]
    compared = (
        incoming.union(existing)
        .where("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(*map(F.expr, agg_exprs))
    )
    needs_version = (
        "open_versions = 0 OR (undated = 0 AND profile.updated_at > last_start)"
    )
    changed = compared.where(
        f"profile IS NULL OR profile.updated_at > first_start OR {needs_version}"
    )
    change_flags = ["profile IS NULL AS is_gone", f"{needs_version} AS needs_version"]
    return changed.selectExpr("user_id", "profile.*", *change_flags)


def get_snapshot_run_times(table: Table) -> set[datetime]:
    """Return the run times of the exports already merged into the stored snapshot."""
    run_times = {*table.progress.get("runs", []), table.progress.get("run_time")} - {
        None
    }
    return set(map(datetime.fromisoformat, run_times))


def has_run_at_or_after(table: Table, run_time: datetime) -> bool:
    """Return whether this run or a later one has been merged into the stored snapshot."""
    return any(run >= run_time for run in get_snapshot_run_times(table))


def update_snapshot(
    table: Table,
    users: DataFrame,
    run_time: datetime,
    inherited: DataFrame | None = None,
) -> bool:
    """Merge an export into the stored snapshot, unless this run or a later one was already applied.

    If the table does not exist yet, it is seeded from the ``inherited`` history or starts empty.
    Returns whether the export was applied.
    """
    if has_run_at_or_after(table, run_time):
        return False
    history = table.read() if table.exists() else inherited
    if history is None:
        history = users.sparkSession.createDataFrame([], USER_SNAPSHOTS_SCHEMA)
    runs = [*table.progress.get("runs", []), run_time.isoformat()]
    table.replace(
        merge_snapshot(history, users, run_time), {"run_time": runs[-1], "runs": runs}
    )
    return True
