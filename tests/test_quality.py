"""Tests for data quality monitors: exact row counts and behavior at threshold boundaries."""

import re
from datetime import date, timedelta
from tallyhouse.quality import monitors
from tests.support.shuffles import get_executed_plan
from tests.support.tables import make_dataframe, make_transaction, parse_utc, values


def test_volume_anomalies_use_exclusive_thresholds_and_flag_empty_days_as_drops(spark):
    daily_counts = [4] * 28 + [6, 7, 0, 1, 2]
    days = [
        str(date(2025, 1, 1) + timedelta(days=n))
        for n, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    result_df = monitors.detect_volume_anomalies(
        make_dataframe(
            spark, "raw_transactions", [make_transaction("t", day) for day in days]
        )
    )
    verdicts = [
        verdict for _, verdict in values(result_df, "transaction_date", "verdict")
    ]
    assert verdicts == ["no_baseline"] * 28 + [
        "normal",
        "spike",
        "drop",
        "drop",
        "normal",
    ]


def test_pending_summary_deduplicates_and_excludes_settled_transactions(spark):
    rows = [
        *(
            make_transaction("repeated", time, status="pending")
            for time in ("2025-01-09", "2025-01-09 23:30")
        ),
        make_transaction("fresh", "2025-01-09 23:00:01", status="pending"),
        make_transaction("settled", "2025-01-01", status="pending"),
        make_transaction("settled", "2025-01-01", status="failed"),
        make_transaction("later", "2025-01-11", status="pending"),
    ]
    summary_df = monitors.summarize_pending_by_age(
        make_dataframe(spark, "raw_transactions", rows), parse_utc("2025-01-10")
    )
    assert values(summary_df, "min_age_hours", "pending_count") == [(0, 1), (24, 1)]


def test_profiling_scales_partitions_with_input_size_and_keeps_counts_exact(
    spark, monkeypatch
):
    monkeypatch.setattr(monitors, "VALUES_PER_TASK", 100)
    for num_rows, expected_partitions in ((500, "10"), (1500, "30")):
        df = spark.range(num_rows).selectExpr(
            "id", "CASE id % 4 WHEN 0 THEN id WHEN 1 THEN -1 END AS mixed"
        )
        profile_df = monitors.profile_tables({"numbers": df}, parse_utc("2025-05-01"))
        counts = {
            row.column_name: (row.row_count, row.null_count, row.distinct_count)
            for row in profile_df.collect()
        }
        assert counts == {
            "id": (num_rows, 0, num_rows),
            "mixed": (num_rows, num_rows // 2, num_rows // 4 + 1),
        }
        assert re.findall(
            r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM",
            get_executed_plan(profile_df),
        ) == [expected_partitions]
