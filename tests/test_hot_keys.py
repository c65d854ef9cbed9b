"""Test user timeline reports under data skew, where a third of all rows share one user and timestamp."""

import pytest

from tallyhouse.named_queries import get_named_queries
from tallyhouse.operators import timeline
from tallyhouse.operators.skew import HOT_KEY_ROWS_SETTING
from tallyhouse.storage.scratch import materialize
from tests.support.compare import assert_same_rows, compute_expected_rows
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.tables import (
    write_landing_tables,
    settings,
    make_transaction,
    version,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    tables = generate_edge_case_tables(seed=3)
    tables["raw_transactions"] += [
        make_transaction(f"same{n}", "2025-03-31 00:05") for n in range(500)
    ]
    tables["user_snapshots"] += [version("u1", 3, "2025-03-31 00:04")] * 60
    return write_landing_tables(tmp_path_factory.mktemp("hot"), **tables)


@pytest.mark.parametrize(
    "name",
    [
        "int_user_kyc_history",
        "dq_snapshot_integrity",
        "trading_sessions",
        "conversion_chains",
    ],
)
def test_hot_key_with_tied_timestamps_is_sliced_without_changing_results(
    spark, folder, monkeypatch, name
):
    materialized_dfs = []

    def materialize_spy(df, purpose):
        materialized_dfs.append(materialize(df, purpose))
        return materialized_dfs[-1]

    monkeypatch.setattr(timeline, "materialize", materialize_spy)
    with settings(spark, {HOT_KEY_ROWS_SETTING: "20"}):
        assert_same_rows(
            get_named_queries()[name](spark, folder),
            compute_expected_rows(name, folder),
        )
    assert materialized_dfs[0].select("_slice").distinct().count() > 1
