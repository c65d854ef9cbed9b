"""Tests for the physical plan properties that determine whether jobs scale to large inputs."""

import re

import pytest

from tallyhouse.analytics import queries as analytics
from tallyhouse.models.dataset import Dataset
from tallyhouse.models.fact import with_kyc_level
from tallyhouse.models.kyc_history import kyc_history
from tallyhouse.operators.joins import join_lookup
from tallyhouse.quality import queries as quality
from tallyhouse.rates import queries as rates
from tests.support.tables import settings

NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "2000",
}
SMALL_TASK_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB",
}


@pytest.fixture
def plan_of(spark, capsys):
    """Disable automatic broadcast joins and yield a function that returns a DataFrame's physical plan as text."""

    def explain(df):
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    with settings(spark, NO_BROADCAST_SETTINGS):
        yield explain


def test_fact_avoids_cross_joins_and_python_udfs_and_deduplicates_before_shuffle(
    spark, odd_folder, plan_of
):
    plan = plan_of(Dataset(spark, odd_folder)["fct_transactions"])
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|SinglePartition", plan)
    assert re.search(r"WindowGroupLimit .*txn_id.* Partial", plan)
    assert plan.count("BroadcastExchange") == plan.count("LocalTableScan [key_hash") > 0


@pytest.mark.parametrize(
    "query",
    [
        analytics.usd_valuation_last_known_rate,
        analytics.user_month_end_positions,
        analytics.kyc_month_end_population,
        analytics.rolling_active_users,
        quality.dq_snapshot_integrity,
        quality.fact_exclusion_audit,
        rates.rates_forward_fill,
    ],
)
def test_calendar_and_range_queries_avoid_cross_joins(
    spark, odd_folder, plan_of, query
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python", plan_of(query(spark, odd_folder))
    )


@pytest.mark.parametrize(
    "query", [analytics.trading_sessions, analytics.fifo_cost_basis]
)
def test_shuffles_once_for_deduplication_and_once_for_windows_and_aggregates(
    spark, odd_folder, plan_of, query
):
    assert plan_of(query(spark, odd_folder)).count("Exchange") == 2


def test_report_uses_column_pruning_and_predicate_pushdown(spark, odd_folder, plan_of):
    plan = plan_of(analytics.heavy_hitter_users(spark, odd_folder))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "user_id:string,created_at:timestamp"
    }
    assert "IsNotNull(created_at)" in plan


def test_skew_join_splits_hot_key_with_aggregated_lookup(spark, plan_of):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key", "sha1(string(id)) AS text"
    )
    with settings(spark, SMALL_TASK_SETTINGS):
        joined_df = join_lookup(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_splits_hot_user_with_short_derived_history(spark, plan_of, how):
    transactions_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "string(if(id % 3 = 0, 0, id % 5000)) AS user_id",
        "timestamp_seconds(id) AS created_at",
        "sha1(string(id)) AS txn_id",
    )
    timestamp_exprs = [
        f"timestamp_seconds(id DIV 5000 * 10000) AS {name}"
        for name in ("updated_at", "loaded_at")
    ]
    snapshot_df = spark.range(15_000).selectExpr(
        "string(id % 5000) AS user_id",
        "1 AS kyc_level",
        *timestamp_exprs,
        "timestamp(NULL) AS snapshot_valid_to",
    )
    with settings(spark, SMALL_TASK_SETTINGS):
        joined_df = with_kyc_level(transactions_df, kyc_history(snapshot_df), how)
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in plan_of(joined_df)
