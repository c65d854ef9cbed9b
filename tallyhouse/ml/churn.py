"""Predict churn: the probability that a recently active user makes no transaction in the next 30 days."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.ml.logistic import LogisticModel
from tallyhouse.models.selection import filter_not_null
from tallyhouse.storage.folder import Folder

# A user is active if they transacted in the last ACTIVE_DAYS, and churns if they do not in the next HORIZON_DAYS.
ACTIVE_DAYS, HORIZON_DAYS = 60, 30
# Default number of historical cutoffs used for training, spaced one horizon apart.
TRAINING_CUTOFFS = 3

_FEATURES = ("silence", "missed_days", "tenure", "recent_days", "active_days", "trades")


def compute_daily_activity(transactions: DataFrame) -> DataFrame:
    """Return the transaction count (any status) and the latest transaction time per user and day."""
    by_user_day = filter_not_null(transactions, "user_id", "created_at").groupBy(
        "user_id", F.to_date("created_at").alias("day")
    )
    return by_user_day.agg(
        F.count("*").alias("rows"), F.max("created_at").alias("last_at")
    )


@dataclass(frozen=True)
class ChurnModel:
    """A logistic regression on a user's transaction recency, frequency and tenure."""

    regression: LogisticModel

    @classmethod
    def fit(
        cls, activity: DataFrame, cutoff: date, training_cutoffs: int = TRAINING_CUTOFFS
    ) -> ChurnModel:
        """Train only on activity before ``cutoff``, using historical cutoffs whose outcomes are known.

        Each of the ``training_cutoffs`` produces one labelled row per user active at that date. A row's
        features are computed from the user's full history before its cutoff.
        """
        historical_cutoffs = [
            cutoff - timedelta(days=HORIZON_DAYS * steps)
            for steps in range(1, training_cutoffs + 1)
        ]
        examples = _build_labelled_features(
            activity.where(F.col("day") < cutoff), historical_cutoffs
        )
        return cls(
            LogisticModel.fit(examples, "churned", _FEATURES, categories={}, penalty=1)
        )

    def score(self, activity: DataFrame, cutoff: date) -> DataFrame:
        """Return the users active at ``cutoff`` with their ``churn_probability`` and observed ``churned`` label."""
        probability = self.regression.probability().alias("churn_probability")
        return _build_labelled_features(activity, [cutoff]).select(
            "user_id", "last_transaction_at", "churned", probability
        )

    def save(self, spark: SparkSession, location: str) -> None:
        """Write the model to a new folder."""
        self.regression.save(Folder(spark, location))

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> ChurnModel:
        """Read a saved model."""
        return cls(LogisticModel.load(Folder(spark, location)))


def _build_labelled_features(activity: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Build one row per cutoff and active user, with features from prior days and ``churned`` from the horizon."""
    days_ago = F.datediff("cutoff", "day")

    def when_before_cutoff(value: Column, lookback_days: int | None = None) -> Column:
        return F.when(
            days_ago.between(1, lookback_days) if lookback_days else days_ago >= 1,
            value,
        )

    recency = F.min(when_before_cutoff(days_ago))
    tenure = F.max(when_before_cutoff(days_ago))
    feature_exprs = {
        "silence": recency,
        # Expected number of active days since the last transaction, at the user's historical activity rate.
        "missed_days": recency
        * F.count(when_before_cutoff(days_ago))
        / (tenure - recency + HORIZON_DAYS),
        "tenure": F.least(tenure, F.lit(ACTIVE_DAYS + HORIZON_DAYS)),
        "recent_days": F.count(when_before_cutoff(days_ago, HORIZON_DAYS // 2)),
        "active_days": F.count(
            when_before_cutoff(days_ago, ACTIVE_DAYS + HORIZON_DAYS)
        ),
        "trades": F.sum(when_before_cutoff(F.col("rows"), ACTIVE_DAYS)),
    }
    return (
        activity.withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .groupBy("user_id", "cutoff")
        .agg(
            F.max(when_before_cutoff(F.col("last_at"), ACTIVE_DAYS)).alias(
                "last_transaction_at"
            ),
            (F.count_if(days_ago.between(1 - HORIZON_DAYS, 0)) == 0).alias("churned"),
            *(
                F.round(F.log1p(value), 1).alias(name)
                for name, value in feature_exprs.items()
            ),
        )
        .where("last_transaction_at IS NOT NULL")
    )
