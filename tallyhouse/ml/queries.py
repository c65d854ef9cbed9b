"""Named jobs that fit a model and return its scores.

Models that can score new data are saved to ``warehouse``, or to a scratch warehouse if none is given.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analytics.pricing import value_at_market
from tallyhouse.ml import churn, failure, forecast, suspicion
from tallyhouse.models.dataset import Dataset
from tallyhouse.rates.series import get_hourly_prices
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.warehouse import FITTED


def transaction_failure_model(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    cutoff: date = date(2025, 3, 1),
) -> DataFrame:
    """Train the failure model on transactions before the cutoff and score those on or after it."""
    dataset = Dataset.for_job(spark, folder, warehouse)
    labeled = failure.label_settled_transactions(dataset["stg_transactions"])
    features = failure.with_context_features(labeled, dataset["int_user_kyc_history"])
    unused_cols = (
        "user_id",
        "destination_currency",
        "source_amount",
        "destination_amount",
    )
    examples = materialize(features.drop(*unused_cols), "examples")
    model = failure.FailureModel.fit(examples.where(F.col("created_at") < cutoff))
    dataset.warehouse.files(FITTED, "transaction_failure").replace(
        partial(model.save, spark)
    )
    scored = model.score(examples.where(F.col("created_at") >= cutoff))
    return scored.select("txn_id", "created_at", "failed", "failure_probability")


def user_churn_model(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    cutoff: date = date(2025, 4, 1),
    training_cutoffs: int = churn.TRAINING_CUTOFFS,
) -> DataFrame:
    """Predict which users active before the cutoff will make no transactions in the following 30 days.

    The model is trained on the users who were active at ``training_cutoffs`` earlier dates, 30 days apart.
    """
    dataset = Dataset.for_job(spark, folder, warehouse)
    activity = materialize(
        churn.compute_daily_activity(dataset["stg_transactions"]), "activity"
    )
    model = churn.ChurnModel.fit(activity, cutoff, training_cutoffs)
    dataset.warehouse.files(FITTED, "user_churn").replace(partial(model.save, spark))
    return model.score(activity, cutoff)


def daily_demand_forecast(
    spark: SparkSession, folder: str, cutoff: date = date(2025, 4, 3)
) -> DataFrame:
    """Return daily forecast and actual transaction counts per source currency for four weeks from the cutoff."""
    demand = materialize(
        forecast.compute_daily_demand(Dataset(spark, folder)["stg_transactions"]),
        "demand",
    )
    return forecast.forecast_demand(demand, cutoff)


def suspicious_activity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank users for compliance review by how anomalous their trading is for their KYC level."""
    dataset = Dataset(spark, folder)
    valued_fact = value_at_market(
        dataset["fct_transactions"], get_hourly_prices(dataset["stg_rates"])
    )
    return suspicion.compute_suspicion_scores(valued_fact, dataset["stg_users"])
