"""Test that incremental jobs match a full rebuild after any interruption and rewrite minimal data."""

from datetime import date
from functools import partial
from pathlib import Path

import pytest

from tallyhouse.incremental import queries
from tallyhouse.incremental.transactions import (
    PARTITION_COLUMN,
    merge_changes,
    upsert_transactions,
)
from tallyhouse.models.catalog import MODELS, SNAPSHOT
from tallyhouse.models.dataset import Dataset
from tallyhouse.quality.queries import daily_layer_reconciliation
from tallyhouse.session import run_concurrently
from tallyhouse.storage.warehouse import QUARANTINE
from tests.support.compare import assert_same_rows, compute_expected_rows
from tests.support.faults import Stopped, stopping_before_commit
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.tables import (
    make_candle,
    write_landing_tables,
    make_transaction,
    values,
    version,
)

DAYS = ["2025-01-01", "2025-01-02", "2025-01-03"]


def make_sale(txn_id, day, amount=8):
    return make_transaction(txn_id, day, pays=(amount, "AAA"), gets=(1, "BBB"))


@pytest.fixture
def three_days(spark, tmp_path, warehouse):
    """Return a three-day dataset with one transaction and one rate per day."""
    landing_dir = write_landing_tables(
        tmp_path,
        raw_transactions=[make_sale(f"t{n}", day) for n, day in enumerate(DAYS, 1)],
        raw_rates=[make_candle("AAA", day, 2) for day in DAYS],
        user_snapshots=[version("u1", 1, "2024-01-01")],
    )
    return Dataset(spark, landing_dir, warehouse)


def get_unchanged_partitions(previous_dirs, table):
    return [
        Path(data_dir).name[-10:]
        for data_dir in table.data_folders()
        if data_dir in previous_dirs
    ]


def assert_models_consistent(dataset):
    """Assert that no model is stale and each derived model matches a rebuild from its stored inputs."""

    def assert_matches_rebuild(model):
        rebuilt_df = model.compute(
            [dataset[source] for source in model.inputs], dataset.parameters
        )
        assert_same_rows(dataset.table(model.name).read(), rebuilt_df)

    assert not any(map(dataset.is_stale, MODELS))
    derived_models = [
        model
        for model in MODELS.values()
        if model is not SNAPSHOT and model.inputs[0] in MODELS
    ]
    run_concurrently(
        dataset.spark,
        *(partial(assert_matches_rebuild, model) for model in derived_models),
    )


def test_upsert_resumes_after_interruption_without_reprocessing_batches(
    spark, odd_folder, warehouse
):
    dataset = Dataset(spark, odd_folder, warehouse)
    with stopping_before_commit("current_transactions", 2), pytest.raises(Stopped):
        upsert_transactions(dataset)
    table = upsert_transactions(dataset)
    assert list(table.progress["batches"]) == ["2025-05-01", "2025-05-02", "2025-05-03"]
    assert upsert_transactions(dataset).version == 2
    assert_same_rows(
        table.read().drop(PARTITION_COLUMN),
        compute_expected_rows("transactions_upsert", odd_folder),
    )

    null_key_changes = sorted(
        {
            (change_id,)
            for change_id, _, txn_id, *_ in generate_edge_case_tables()[
                "transaction_changes"
            ]
            if txn_id is None
        }
    )
    assert (
        null_key_changes
        == values(
            warehouse.table(QUARANTINE, "transaction_changes").read(), "change_id"
        )
        != []
    )


def test_merge_rejects_late_arriving_change_when_feed_lacks_newer_changes(
    spark, tmp_path, warehouse
):
    def make_feed_dataset(name, arrived_at):
        change = (1, arrived_at, *make_transaction("t1", "2025-01-01"))
        return Dataset(
            spark,
            write_landing_tables(
                tmp_path / name, raw_transactions=[], transaction_changes=[change]
            ),
            warehouse,
        )

    merge_changes(make_feed_dataset("recent", "2025-05-02"))
    with pytest.raises(ValueError, match="came late"):
        merge_changes(make_feed_dataset("late", "2025-05-01"))


def test_restatement_previews_new_export_against_stored_snapshot(
    spark, three_days, tmp_path
):
    write_landing_tables(tmp_path, raw_users=[("u1", 1, None, "2024-01-01")])
    for name in ("stg_users", "stg_transactions", "snapshot_users"):
        three_days.build(name)
    next_landing_dir = write_landing_tables(
        tmp_path / "tomorrow", raw_users=[("u1", 2, None, "2025-01-03")]
    )
    preview_df = queries.kyc_fact_restatement(
        spark, next_landing_dir, three_days.warehouse.folder.location
    )
    assert values(preview_df, "txn_id", "change_type", "new_kyc_level") == [
        ("t3", "relevelled", 2)
    ]
    assert three_days.table("snapshot_users").version == 1
