"""Logistic regression on named columns, fitted on pre-aggregated rows weighted by count."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.storage.folder import Folder
from tallyhouse.storage.scratch import materialize

_MODEL_FILE = "regression.json"
# Further decimal places are nondeterministic: they depend on the order in which partial sums reach the optimizer.
_PROBABILITY_PLACES = 6


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model whose log-odds are the intercept plus a weighted sum of SQL expressions.

    Scoring uses a native column expression, so it needs no feature vectors and stays in whole-stage codegen.
    """

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        label: str,
        numeric_cols: Sequence[str],
        categories: Mapping[str, Sequence[int]],
        penalty: float,
    ) -> LogisticModel:
        """Fit a binary classifier on non-null ``numeric_cols`` and the one-hot encoded values in ``categories``.

        Rows with identical features and label are first aggregated into one weighted row. With low-cardinality
        features, the optimizer iterates over a small table and the input is read only once. ``penalty`` is the
        precision of a Gaussian (L2) prior on each standardized coefficient; its effect shrinks as the data grows.
        """
        terms = [
            *numeric_cols,
            *(
                f"int({col} <=> {value})"
                for col, values in categories.items()
                for value in values
            ),
        ]
        counts = training_df.groupBy(*numeric_cols, *categories, label).count()
        observed = counts.selectExpr(
            f"array({', '.join(terms)}) AS terms",
            f"int({label}) AS label",
            "count AS weight",
        )
        # Add one all-zero row per class so the fit is well defined even when a class is missing.
        padding = training_df.sparkSession.range(0, 2, 1, 1).selectExpr(
            f"array_repeat(0D, {len(terms)})", "int(id)", "1"
        )
        weighted_df = materialize(observed.union(padding), "cells")
        total_weight = weighted_df.agg(F.sum("weight")).first()[0]
        estimator = LogisticRegression(
            weightCol="weight", regParam=penalty / total_weight, tol=1e-4
        )
        model = estimator.fit(
            weighted_df.withColumn("features", array_to_vector("terms"))
        )
        return cls(
            model.intercept, dict(zip(terms, model.coefficients.toArray().tolist()))
        )

    def probability(self) -> Column:
        """Return a column expression for the probability of the positive class."""
        log_odds = " + ".join(
            [
                f"{self.intercept}D",
                *(f"{weight}D * {term}" for term, weight in self.weights.items()),
            ]
        )
        return F.expr(f"round(1 / (1 + exp(-({log_odds}))), {_PROBABILITY_PLACES})")

    def save(self, folder: Folder) -> None:
        """Save the model to a folder, which must not already contain one."""
        folder.publish_json(_MODEL_FILE, asdict(self))

    @classmethod
    def load(cls, folder: Folder) -> LogisticModel:
        """Load a saved model."""
        return cls(**folder.read_json(_MODEL_FILE))
