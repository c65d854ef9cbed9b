"""Tests for the ML models: holdout accuracy, absence of data leakage, and scoring with saved models."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tallyhouse.ml import churn, failure, queries
from tallyhouse.ml.forecast import forecast_demand
from tallyhouse.models.dataset import Dataset
from tallyhouse.storage.warehouse import FITTED
from tests.support.compare import assert_same_rows, compute_expected_rows
from tests.support.tables import (
    write_landing_tables,
    make_transaction,
    parse_utc,
    values,
    version,
)


@pytest.fixture(scope="module")
def sample(samples):
    return samples / "sf0.01"


def compute_roc_auc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def write_sample_before_cutoff(sample_dir, landing_dir, cutoff):
    """Write the sample transactions created before the cutoff to a landing directory and return its path."""
    transactions = pq.read_table(
        sample_dir / "raw_transactions.parquet",
        filters=pc.field("created_at") < parse_utc(cutoff),
    )
    pq.write_table(transactions, landing_dir / "raw_transactions.parquet")
    return str(landing_dir)


def test_failure_model_predicts_holdout_period_without_label_leakage(
    spark, sample, warehouse
):
    scored_df = queries.transaction_failure_model(
        spark, str(sample), warehouse.folder.location
    )
    data = Dataset(spark, str(sample))
    settled_df = failure.label_settled_transactions(data["stg_transactions"])
    base_rate = (
        settled_df.where("created_at < '2025-03-01'")
        .selectExpr("avg(int(failed))")
        .first()[0]
    )
    pdf = scored_df.toArrow().to_pandas()
    assert (
        len(pdf) > 2000
        and pdf.txn_id.is_unique
        and pdf.failure_probability.between(0, 1).all()
    )
    assert compute_roc_auc(pdf.failed, pdf.failure_probability) >= 0.68
    assert ((pdf.failed - pdf.failure_probability) ** 2).mean() < (
        (pdf.failed - base_rate) ** 2
    ).mean()

    saved_model = failure.FailureModel.load(
        spark, warehouse.files(FITTED, "transaction_failure").current()
    )
    unlabeled_df = settled_df.where("created_at >= '2025-03-01'").drop("failed")
    rescored_df = saved_model.score(
        failure.with_context_features(unlabeled_df, data["int_user_kyc_history"])
    )
    assert_same_rows(
        rescored_df.select("txn_id", "failure_probability"),
        scored_df.select("txn_id", "failure_probability"),
    )


def test_churn_model_predicts_without_future_data(spark, sample, warehouse, tmp_path):
    scored_df = queries.user_churn_model(spark, str(sample), warehouse.folder.location)
    pdf = scored_df.toArrow().to_pandas()
    assert len(pdf) > 300 and pdf.churn_probability.between(0, 1).all()
    assert compute_roc_auc(pdf.churned, pdf.churn_probability) >= 0.75
    assert ((pdf.churned - pdf.churn_probability) ** 2).mean() < pdf.churned.var(ddof=0)

    history_only_df = queries.user_churn_model(
        spark, write_sample_before_cutoff(sample, tmp_path, "2025-04-01")
    )
    expected = dict(zip(pdf.user_id, pdf.churn_probability))
    assert dict(values(history_only_df, "user_id", "churn_probability")) == expected

    saved_model = churn.ChurnModel.load(
        spark, warehouse.files(FITTED, "user_churn").current()
    )
    activity_df = churn.compute_daily_activity(
        Dataset(spark, str(sample))["stg_transactions"]
    )
    assert_same_rows(saved_model.score(activity_df, date(2025, 4, 1)), scored_df)


def test_churn_windows_include_start_and_exclude_end(spark, tmp_path):
    times_by_user = {
        "long gone": ["2025-01-30 23:59:59"],
        "back at once": ["2025-01-31", "2025-04-01"],
        "back too late": ["2025-03-31 23:59:59", "2025-05-01"],
        "new": ["2025-04-01"],
    }
    landing_dir = write_landing_tables(
        tmp_path,
        raw_transactions=[
            make_transaction("t", time, user)
            for user, times in times_by_user.items()
            for time in times
        ],
    )
    # A SparkSession is no longer serializable once it has observed metrics, so scoring must not capture it.
    observation = Observation()
    spark.range(1).observe(observation, F.count("*")).collect()
    scored_df = queries.user_churn_model(spark, landing_dir).where(
        "churn_probability BETWEEN 0 AND 1"
    )
    assert values(scored_df, "user_id", "churned") == [
        ("back at once", False),
        ("back too late", True),
    ]


def test_forecast_beats_mean_baseline_without_future_data(spark, sample, tmp_path):
    forecast_df = queries.daily_demand_forecast(spark, str(sample))
    pdf = forecast_df.toArrow().to_pandas()
    transactions_pdf = compute_expected_rows("stg_transactions", sample).to_pandas()
    daily_counts = transactions_pdf.groupby(
        ["source_currency", transactions_pdf.created_at.dt.date]
    ).size()
    assert list(pdf.actual_count) == [
        daily_counts.get(key, 0) for key in zip(pdf.source_currency, pdf.forecast_date)
    ]

    train_pdf = transactions_pdf[transactions_pdf.created_at < "2025-04-03"]
    assert (
        len(pdf) == 28 * train_pdf.source_currency.nunique()
        and (pdf.forecast_count >= 0).all()
    )
    baseline = pdf.source_currency.map(
        train_pdf[train_pdf.created_at >= "2025-03-06"].source_currency.value_counts()
        / 28
    ).fillna(0)
    assert (pdf.forecast_count - pdf.actual_count).abs().sum() <= 0.9 * (
        baseline - pdf.actual_count
    ).abs().sum()

    history_only_df = queries.daily_demand_forecast(
        spark, write_sample_before_cutoff(sample, tmp_path, "2025-04-03")
    )
    assert_same_rows(
        history_only_df.drop("actual_count"), forecast_df.drop("actual_count")
    )


def test_forecast_is_robust_to_single_day_outlier(spark):
    days = [date(2025, 4, 3) - timedelta(days=offset) for offset in range(1, 57)]
    demand = [("AAA", day, 100) for day in days] + [("BBB", days[40], 1_000_000)]
    forecast_df = forecast_demand(
        spark.createDataFrame(demand, ["source_currency", "day", "rows"]),
        date(2025, 4, 3),
    )
    assert set(values(forecast_df, "source_currency", "forecast_count")) == {
        ("AAA", 99),
        ("BBB", 1),
    }


def test_forecast_assigns_small_share_to_inactive_currency(spark):
    days = [date(2025, 4, 3) - timedelta(days=offset) for offset in range(1, 120)]
    demand = [
        ("OLD" if offset > 62 else "NEW", day, 1000) for offset, day in enumerate(days)
    ]
    forecast_df = forecast_demand(
        spark.createDataFrame(demand, ["source_currency", "day", "rows"]),
        date(2025, 4, 3),
    )
    assert (
        100
        < dict(values(forecast_df, "source_currency", "forecast_count"))["OLD"]
        < 125
    )


def test_suspicious_activity_is_scored_relative_to_kyc_level(spark, tmp_path):
    amounts = {(f"small{n}", 0): 10 + n for n in range(30)} | {
        (f"large{n}", 3): 90_000 + 1000 * n for n in range(30)
    }
    amounts["whale", 0] = 100_000
    transactions = [
        make_transaction(user, "2025-01-01 12:00", user, pays=(amount, "USDT"))
        for (user, _), amount in amounts.items()
    ]
    landing_dir = write_landing_tables(
        tmp_path,
        raw_transactions=transactions,
        raw_rates=[],
        raw_users=[(user, level, None, None) for user, level in amounts],
        user_snapshots=[version(user, level, "2024-01-01") for user, level in amounts],
    )
    review_queue = values(
        queries.suspicious_activity_scores(spark, landing_dir),
        "review_rank",
        "user_id",
        "score",
    )
    assert len(review_queue) == len(amounts)
    assert (
        review_queue[0][:2] == (1, "whale")
        and review_queue[0][2] > 3 * review_queue[1][2]
    )
