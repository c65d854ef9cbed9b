"""Tests that the optimizations reducing shuffle volume in warehouse builds and updates do not lose rows."""

from datetime import date

import pytest

from tallyhouse.incremental.transactions import merge_changes
from tallyhouse.models.dataset import Dataset
from tallyhouse.operators import date_tasks, sieve
from tallyhouse.operators.joins import null_safe_semi_join, null_safe_anti_join
from tallyhouse.storage.table import MAX_FILES_PER_DATE
from tallyhouse.storage.upsert import upsert
from tests.support.compare import assert_same_rows, compute_expected_rows
from tests.support.tables import LARGE_SCALE_SETTINGS, settings, values


def test_fact_table_is_complete_when_date_partitions_span_multiple_tasks(
    spark, odd_folder, warehouse, monkeypatch
):
    monkeypatch.setattr(date_tasks, "MOST_ROWS", 20)
    with settings(spark, LARGE_SCALE_SETTINGS):
        fact_table = Dataset(spark, odd_folder, warehouse).build("fct_transactions")
    assert_same_rows(
        fact_table.read(), compute_expected_rows("fct_transactions", odd_folder)
    )


@pytest.mark.parametrize("is_overfull", [False, True])
def test_bloom_filter_joins_are_exact_with_null_and_duplicate_keys(
    spark, monkeypatch, is_overfull
):
    if is_overfull:
        monkeypatch.setattr(sieve, "_WORD", "_key_hash & 1")
    left_df = spark.range(600).selectExpr("nullif(id % 300, 7) AS key", "id")
    right_df = spark.range(80).selectExpr("int(nullif(id % 40, 1) * 5) AS key")
    true_negatives_df, false_positives_df = sieve.bloom_anti_join(
        left_df, right_df, ["key"]
    )
    assert values(true_negatives_df.union(false_positives_df)) == values(
        null_safe_anti_join(left_df, right_df, ["key"])
    )
    assert values(sieve.bloom_semi_join(left_df, right_df, ["key"])) == values(
        null_safe_semi_join(left_df, right_df, ["key"])
    )
    assert false_positives_df.isEmpty() != is_overfull


def test_upserts_limit_file_count_per_partition(spark, warehouse):
    table = warehouse.table("marts", "things", partition_by="day", key=["id"])
    for n in range(MAX_FILES_PER_DATE + 2):
        upsert(
            table,
            spark.sql(f"SELECT {n} AS id, DATE '2025-01-01' AS day"),
            [date(2025, 1, 1)],
        )
        assert len(table.read().inputFiles()) <= MAX_FILES_PER_DATE
    assert values(table.read(), "id") == [(n,) for n in range(MAX_FILES_PER_DATE + 2)]
