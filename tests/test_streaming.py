"""Test that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import shutil
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.models.dataset import Dataset
from tallyhouse.storage.warehouse import QUARANTINE
from tallyhouse.streaming.queries import STREAM_JOBS, stream_transaction_ingest
from tests.support.compare import assert_same_rows, compute_expected_rows
from tests.support.faults import stopping_before_commit
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.tables import (
    write_landing_tables,
    page,
    settings,
    make_transaction,
    values,
    version,
)

# Job name -> (reference query for the expected result, last table written in each micro-batch).
CASES = {
    "transactions": ("stream_transaction_ingest", "transactions"),
    "fct_transactions": ("stream_fact_enrichment", "fct_transactions"),
    "hourly_pair_volume": ("stream_hourly_pair_volume", "hourly_pair_volume"),
    "velocity_alerts": ("stream_velocity_alerts", "velocity_log"),
    "transaction_state": ("stream_transaction_state", "transaction_state_log"),
    "settlement_times": ("stream_settlement_times", "settlement_log"),
    "kyc_change_alerts": ("stream_kyc_change_alerts", "kyc_versions"),
    "candles": ("stream_candle_ingest", "candles"),
}


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_stream_matches_batch_result_after_out_of_order_input_and_crash(
    spark, tmp_path, warehouse, name
):
    job, (reference_query, last_written_table) = STREAM_JOBS[name], CASES[name]
    tables = generate_edge_case_tables(seed=2)
    rows = tables.pop(job.source)
    Random(0).shuffle(rows)
    landing_dir = write_landing_tables(tmp_path, **tables)
    for batch_rows in (rows[0::3], rows[1::3]):
        write_landing_tables(tmp_path, **{job.source: batch_rows})
    with stopping_before_commit(last_written_table, 2), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        job(Dataset(spark, landing_dir, warehouse)).catch_up(files_per_batch=1)

    write_landing_tables(tmp_path, **{job.source: rows[2::3]})
    result_df = job(Dataset(spark, landing_dir, warehouse)).catch_up(files_per_batch=1)
    assert_same_rows(result_df, compute_expected_rows(reference_query, landing_dir))


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_small_batch_does_not_read_or_rewrite_unaffected_partitions(
    spark, tmp_path, warehouse, name
):
    def make_source_rows(seq, day):
        timestamp = f"{day} 12:00"
        txn_ids = [f"{day}/{n}" for n in range(5)]
        status = ["pending", "completed"][seq // 10]
        return {
            "raw_transactions": [
                make_transaction(txn_id, timestamp, status=status) for txn_id in txn_ids
            ],
            "transaction_changes": [
                (
                    seq,
                    timestamp,
                    *make_transaction(txn_ids[0], timestamp, status=status),
                )
            ],
            "user_extracts": [
                (timestamp, day, n + seq, None, f"{day} 12:{seq:02}:0{n}")
                for n in range(2)
            ],
            "candle_pages": [page(seq, "AAA", timestamp, {timestamp: seq})],
        }[job.source]

    job = STREAM_JOBS[name]
    days = [f"2025-0{month}-01" for month in range(1, 7)]
    dataset = Dataset(
        spark,
        write_landing_tables(
            tmp_path, raw_rates=[], user_snapshots=[version("u1", 1, "2024-01-01")]
        ),
        warehouse,
    )
    write_landing_tables(
        tmp_path,
        **{
            job.source: [
                row
                for seq, day in enumerate(days)
                for row in make_source_rows(seq, day)
            ]
        },
    )
    job(dataset).catch_up()

    # Corrupt the files in all other date partitions so that any attempt to read them fails.
    files = Path(warehouse.folder.path("live")).glob("*/data/*/*/*.parquet")
    original_contents = {
        file: file.read_bytes() for file in files if days[2] not in file.parent.name
    }
    for file in original_contents:
        file.write_bytes(b"not to be read")
    write_landing_tables(tmp_path, **{job.source: make_source_rows(10, days[2])})
    job(dataset).catch_up()
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert len(original_contents) >= 5
    assert_same_rows(
        job(dataset).result(), compute_expected_rows(CASES[name][0], tmp_path)
    )


def test_incomplete_row_is_quarantined_once_when_batch_is_replayed(
    spark, tmp_path, warehouse
):
    dataset = Dataset(
        spark,
        write_landing_tables(
            tmp_path,
            raw_transactions=[
                make_transaction("t1", "2025-01-01"),
                make_transaction(None, None),
            ],
        ),
        warehouse,
    )
    with stopping_before_commit("transactions", 1), pytest.raises(
        StreamingQueryException
    ):
        STREAM_JOBS["transactions"](dataset).catch_up()
    assert values(STREAM_JOBS["transactions"](dataset).catch_up(), "txn_id") == [
        ("t1",)
    ]
    assert values(
        warehouse.table(QUARANTINE, "live_transactions").read(), "null_columns"
    ) == [("txn_id,created_at",)]


def test_stream_with_missing_checkpoint_fails_instead_of_skipping_rows(
    spark, tmp_path, warehouse
):
    landing_dir = write_landing_tables(
        tmp_path, raw_transactions=[make_transaction("t1", "2025-01-01")]
    )
    stream_transaction_ingest(spark, landing_dir, warehouse.folder.location)
    warehouse_copy = shutil.copytree(
        warehouse.folder.location,
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("_checkpoint"),
    )
    write_landing_tables(
        tmp_path, raw_transactions=[make_transaction("t2", "2025-01-01")]
    )
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        stream_transaction_ingest(spark, landing_dir, str(warehouse_copy))


def test_micro_batch_splits_large_partition_and_coalesces_small_partition(
    spark, tmp_path, warehouse
):
    for file_index in range(4):
        write_landing_tables(
            tmp_path,
            raw_transactions=[
                make_transaction(f"t{file_index}-{n}", "2025-01-01")
                for n in range(5000)
            ],
        )
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB",
    }
    with settings(spark, small_partition_conf):
        result_df = STREAM_JOBS["transactions"](
            Dataset(spark, str(tmp_path), warehouse)
        ).catch_up()
    assert len(result_df.inputFiles()) > 1 and result_df.count() == 20_000
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64MB"}):
        assert len(stream_transaction_ingest(spark, str(tmp_path)).inputFiles()) == 1


def test_stateful_stream_coalesces_small_partition(spark, tmp_path, warehouse):
    changes = [
        (seq, "2025-05-01", *make_transaction(f"t{seq}", "2025-01-01"))
        for seq in range(50)
    ]
    dataset = Dataset(
        spark, write_landing_tables(tmp_path, transaction_changes=changes), warehouse
    )
    assert len(STREAM_JOBS["transaction_state"](dataset).catch_up().inputFiles()) == 1


def test_late_arriving_version_updates_kyc_alert_timestamp(spark, tmp_path, warehouse):
    def ingest_and_get_alerts(*versions):
        extracts = [
            ("2025-05-01", "u1", level, None, f"2025-01-0{day}")
            for day, level in versions
        ]
        job = STREAM_JOBS["kyc_change_alerts"](
            Dataset(
                spark, write_landing_tables(tmp_path, user_extracts=extracts), warehouse
            )
        )
        return values(job.catch_up().selectExpr("day(updated_at)", "direction"))

    assert ingest_and_get_alerts((1, 1), (9, 2)) == [(9, "upgrade")]
    assert ingest_and_get_alerts((5, 2)) == [(5, "upgrade")]
