"""Tests for the SCD Type 2 user snapshot, across successive runs and against a pure Python reference."""

from collections import Counter
from datetime import datetime

import pytest

from tallyhouse.incremental.repair import repair_snapshot
from tallyhouse.incremental.users import catch_up_snapshot
from tallyhouse.models import queries
from tallyhouse.models.catalog import SNAPSHOT
from tallyhouse.models.dataset import Dataset
from tallyhouse.models.snapshot import merge_snapshot, update_snapshot
from tallyhouse.quality.queries import dq_snapshot_integrity
from tallyhouse.settings import DEFAULT_RUN_TIME
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.warehouse import AUDIT, QUARANTINE
from tests.support.compare import assert_same_rows
from tests.support.faults import Stopped, stopping_before_commit
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.tables import (
    make_dataframe,
    write_landing_tables,
    parse_utc,
    values,
    version,
)


def test_snapshot_handles_insert_update_stale_update_delete_and_reinsert(
    spark, warehouse
):
    table = SNAPSHOT.table(warehouse)
    exports = {11: (1, 1), 12: (2, 5), 13: (3, 5), 14: (4, 2), 15: None, 16: (2, 5)}
    for day, profile in exports.items():
        users = (
            [("u1", profile[0], None, datetime(2025, 1, profile[1]))] if profile else []
        )
        assert update_snapshot(
            table,
            make_dataframe(spark, "raw_users", users),
            parse_utc(f"2025-01-{day}"),
        )
    versions_df = table.read().selectExpr(
        "day(loaded_at)",
        "kyc_level",
        "day(snapshot_valid_from)",
        "day(snapshot_valid_to)",
    )
    assert values(versions_df) == [(11, 1, 1, 5), (12, 2, 5, 15), (16, 2, 5, None)]

    for processed_date in ("2025-01-16", "2025-01-12"):
        assert not update_snapshot(
            table, make_dataframe(spark, "raw_users", []), parse_utc(processed_date)
        )


def test_standalone_snapshot_job_reads_current_export_instead_of_stale_staging(
    spark, tmp_path, warehouse
):
    location = warehouse.folder.location
    yesterday_dir, today_dir = (
        write_landing_tables(
            tmp_path / f"day{n}", raw_users=[("u1", n, None, f"2025-01-0{n}")]
        )
        for n in (1, 2)
    )
    queries.stg_users(spark, yesterday_dir, location, parse_utc("2025-01-01"))
    assert values(
        queries.snapshot_users(spark, today_dir, location, parse_utc("2025-01-02")),
        "kyc_level",
    ) == [(2,)]


def test_merge_snapshot_is_idempotent(spark, odd_folder):
    data = Dataset(spark, odd_folder)
    merged_df = materialize(
        merge_snapshot(data["snapshot_users"], data["stg_users"], DEFAULT_RUN_TIME),
        "once",
    )
    assert_same_rows(
        merge_snapshot(merged_df, data["stg_users"], DEFAULT_RUN_TIME), merged_df
    )


def test_catch_up_in_two_batches_matches_sequential_reference_merges(
    spark, tmp_path, warehouse
):
    tables = generate_edge_case_tables()
    history = tables["user_snapshots"]
    extracts = tables["user_extracts"]
    export_times = sorted({row[0] for row in extracts})
    landing_dir = write_landing_tables(tmp_path, user_snapshots=history)
    for batch_times in (export_times[:2], export_times[2:], []):
        write_landing_tables(
            tmp_path, user_extracts=[row for row in extracts if row[0] in batch_times]
        )
        applied, missed = catch_up_snapshot(Dataset(spark, landing_dir, warehouse))
        assert [
            time.replace(tzinfo=None) for time in applied
        ] == batch_times and missed == []

    for time in export_times:
        history = reference_snapshot_merge(
            history, [row[1:] for row in extracts if row[0] == time], time
        )
    assert Counter(values(SNAPSHOT.table(warehouse).read())) == Counter(history)


def test_export_older_than_last_run_is_reported_as_missed(
    spark, tmp_path, warehouse, caplog
):
    profile = ("u1", 1, None, "2025-01-01")
    extracts = [(day, *profile) for day in ("2025-04-30", "2025-05-02")]
    data = Dataset(
        spark,
        write_landing_tables(tmp_path, raw_users=[profile], user_extracts=extracts),
        warehouse,
    )
    data.build("snapshot_users")
    assert [[time.day for time in times] for times in catch_up_snapshot(data)] == [
        [2],
        [30],
    ]
    assert (
        "2025-04-30" in caplog.text
        and warehouse.table(AUDIT, "missed_exports").read().count() == 1
    )


def test_repair_recovers_from_crash_quarantines_originals_and_is_idempotent(
    spark, tmp_path, warehouse
):
    start_dates = ["2025-01-01", "2025-02-01", "2025-02-01", None]
    history = [
        version("u1", level, valid_from) for level, valid_from in enumerate(start_dates)
    ]
    data = Dataset(
        spark, write_landing_tables(tmp_path, user_snapshots=history), warehouse
    )
    with stopping_before_commit("snapshot_users", 1), pytest.raises(Stopped):
        repair_snapshot(data)
    assert data["snapshot_users"].count() == 4

    report_df = repair_snapshot(data).selectExpr(
        "kyc_level", "verdict", "month(repaired_valid_to)"
    )
    assert values(report_df) == [
        (0, "shortened", 2),
        (1, "superseded", None),
        (2, "kept", None),
        (3, "invalid", None),
    ]
    assert (
        values(repair_snapshot(data), "verdict") == [("kept",)] * 2
        and data.table("snapshot_users").version == 1
    )
    assert values(
        warehouse.table(QUARANTINE, "snapshot_versions").read(), "kyc_level"
    ) == [(0,), (1,), (3,)]
    assert dq_snapshot_integrity(spark, warehouse.folder.location).isEmpty()


def reference_snapshot_merge(history, export, run_time):
    def get_recency_key(row):
        _, level, created_at, updated_at = row
        return [(value is not None, value) for value in (updated_at, level, created_at)]

    profiles = {
        row[0].strip(" "): row[1:]
        for row in sorted(export, key=get_recency_key)
        if row[0] is not None
    }
    merged = []
    for user, *attributes, valid_from, valid_to in history:
        if valid_to is None and user not in profiles:
            valid_to = run_time
        elif (
            valid_to is None
            and valid_from
            and profiles[user][2]
            and profiles[user][2] > valid_from
        ):
            valid_to = profiles[user][2]
        merged.append((user, *attributes, valid_from, valid_to))
    users_to_insert = profiles.keys() - {row[0] for row in merged if row[-1] is None}
    return merged + [
        (user, *profiles[user], run_time, profiles[user][2], None)
        for user in users_to_insert
    ]
