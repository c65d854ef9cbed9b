"""Predict transaction failure from the features available at creation time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.ml.logistic import LogisticModel
from tallyhouse.models.selection import filter_not_null, deduplicate_and_drop_conflicts
from tallyhouse.operators.interval_join import join_valid_at
from tallyhouse.settings import COMPLETED, FAILED, KYC_LEVELS
from tallyhouse.storage.folder import Folder
from tallyhouse.storage.scratch import materialize

_LOG_AMOUNT = "ln(nullifzero(abs(double(source_amount))))"
# Clip a log amount's deviation from its currency's mean to this magnitude.
_MAX_SIZE = 5
# Pseudocount added to observed and expected failures to smooth each currency toward the overall rate.
_PRIOR_FAILURES = 10


def label_settled_transactions(transactions: DataFrame) -> DataFrame:
    """Deduplicate completed and failed transactions, drop conflicting IDs and add the ``failed`` label."""
    settled = filter_not_null(transactions, "created_at").where(
        F.col("status").isin(COMPLETED, FAILED)
    )
    return (
        deduplicate_and_drop_conflicts(settled)
        .withColumn("failed", F.col("status") == FAILED)
        .drop("status")
    )


def with_context_features(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Add the point-in-time ``kyc_level`` and the ``hour`` and ``log_amount`` features."""
    kyc_levels = history.select("user_id", "kyc_level", "valid_from", "valid_to")
    return join_valid_at(
        transactions, kyc_levels, "user_id", "created_at", "left"
    ).selectExpr(
        *transactions.columns,
        "kyc_level",
        "hour(created_at) AS hour",
        f"{_LOG_AMOUNT} AS log_amount",
    )


@dataclass(frozen=True)
class FailureModel:
    """Logistic regression on KYC level, hour of day, source currency risk and amount relative to that currency.

    New currencies are added regularly, so they are not one-hot encoded. Instead, ``currencies`` holds
    each currency's mean log amount and log relative risk. Unseen currencies are treated as average.
    """

    currencies: DataFrame
    regression: LogisticModel

    @classmethod
    def fit(cls, training_df: DataFrame) -> FailureModel:
        """Fit on labeled transactions with context features. The input is read twice, so materialize it first."""
        agg_exprs = [
            "avg(log_amount) AS usual",
            "count_if(failed) AS failures",
            "count(*) AS trades",
        ]
        stats = materialize(
            training_df.groupBy("source_currency").agg(*map(F.expr, agg_exprs)),
            "currencies",
        )
        expected_failures = (
            F.col("trades") * stats.selectExpr("sum(failures) / sum(trades)").scalar()
        )
        log_relative_risk = F.log(
            (F.col("failures") + _PRIOR_FAILURES)
            / (expected_failures + _PRIOR_FAILURES)
        )
        currencies = stats.select(
            "source_currency", "usual", log_relative_risk.alias("relative_risk")
        )
        features = _build_features(training_df, currencies)
        categories = {"kyc_level": KYC_LEVELS, "hour": range(24)}
        return cls(
            currencies,
            LogisticModel.fit(
                features, "failed", ["size", "risk"], categories, penalty=10
            ),
        )

    def score(self, transactions: DataFrame) -> DataFrame:
        """Add ``failure_probability`` to transactions with context features. Transaction status is not used."""
        probability = self.regression.probability().alias("failure_probability")
        return _build_features(transactions, self.currencies).select(
            *transactions.columns, probability
        )

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the model to a new folder."""
        folder = Folder(spark, location)
        self.currencies.write.parquet(folder.path("currencies"))
        self.regression.save(folder)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> FailureModel:
        """Load a saved model."""
        folder = Folder(spark, location)
        return cls(
            spark.read.parquet(folder.path("currencies")), LogisticModel.load(folder)
        )


def _build_features(transactions: DataFrame, currencies: DataFrame) -> DataFrame:
    return transactions.join(currencies, "source_currency", "left").selectExpr(
        "*",
        f"least(greatest(rint(zeroifnull(log_amount - usual)), -{_MAX_SIZE}), {_MAX_SIZE}) AS size",
        "rint(zeroifnull(relative_risk) * 10) / 10 AS risk",
    )
