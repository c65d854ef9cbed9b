"""Toxicity scoring with gradient-boosted trees over dense features, calibrated by isotonic regression.

Besides a fixed list of insults, the features use lexicons learned from the labels, so any language is
supported. Applying a lexicon to its own training documents would leak their labels. To avoid this, the
labelled rows are split into folds, each fold's features use lexicons learned from the other folds, and the
calibration is fitted on out-of-fold margins.
"""

from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.boosting import BoostedTrees, Calibration, fit_isotonic, fit_trees
from tallyhouse.llm.shingles import smallest_shingle_hashes
from tallyhouse.llm.text import map_texts
from tallyhouse.llm.toxicity_features import Lexicons, extract_dense_features
from tallyhouse.llm.toxicity_lexicons import FOLDS, TermCounts
from tallyhouse.operators.ranking import first_per_key
from tallyhouse.storage.scratch import materialize


class ToxicityModel(NamedTuple):
    """A fitted toxicity classifier with calibrated probabilities."""

    lexicons: Lexicons
    trees: BoostedTrees
    calibration: Calibration

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(
            self.calibration.apply(
                self.trees.margins(extract_dense_features(texts, self.lexicons))
            )
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_terms: int = 50_000,
    n_trees: int = 50,
    max_depth: int = 3,
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` (0 or 1) from document ``text``, joined on ``doc_id``.

    Training uses at most ``max_documents`` full texts, sampled by a hash of the id, and learns at most
    ``max_terms`` lexicon terms. Null ids, invalid labels and labels without a document are ignored.
    An id with conflicting labels is treated as toxic. Exact and near duplicates count once, so that a heavily
    duplicated text cannot dominate the lexicons. With no labelled documents, every score is 0.
    """
    sample = _sample_training_data(docs, labels, max_documents)
    term_counts = TermCounts.of(sample, max_terms)

    def build_fold_features(fold: int) -> DataFrame:
        features = map_texts(
            F.col("text"),
            partial(_compute_feature_lists, term_counts.lexicons(without=fold)),
            "array<double>",
        )
        return sample.where(F.col("fold") == fold).select(
            "doc_id", "fold", "toxic", features.alias("features")
        )

    lexicons = term_counts.lexicons()
    table = (
        reduce(DataFrame.unionByName, map(build_fold_features, range(FOLDS)))
        .toArrow()
        .sort_by("doc_id")
    )
    n_features = extract_dense_features(pa.array([""]), lexicons).shape[1]
    feature_matrix = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(-1, n_features)
    )
    targets = table["toxic"].to_numpy()
    margins = np.zeros(len(feature_matrix))
    for fold in range(FOLDS):
        held_out = table["fold"].to_numpy() == fold
        margins[held_out] = fit_trees(
            feature_matrix[~held_out], targets[~held_out], n_trees, max_depth
        ).margins(feature_matrix[held_out])
    return ToxicityModel(
        lexicons,
        fit_trees(feature_matrix, targets, n_trees, max_depth),
        fit_isotonic(margins, targets),
    )


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Return the probability, from 0 to 1, that a text is toxic.

    The score depends only on the text, so duplicate rows score the same. Long texts are not truncated, and
    null is scored as empty text. No shuffle is required.
    """
    return map_texts(text, model.scores, "double")


def remove_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose ``text`` scores below the threshold, preserving all columns. Empty input gives empty output."""
    return docs.where(toxicity(F.col("text"), model) < threshold)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).where(
        "toxic IN (0, 1)"
    )
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")
    )
    matched_labels = deduplicated_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")

    # Near duplicates usually share their two smallest shingle hashes, or the next two.
    sample = sample.withColumn(
        "sketch", smallest_shingle_hashes(F.col("text"), shingle_words=5, count=4)
    )
    sample = sample.withColumns(
        {"first": F.slice("sketch", 1, 2), "second": F.slice("sketch", 3, 2)}
    )
    for dedup_key in ("doc_id", "first", "second"):
        sample = first_per_key(sample, [dedup_key], "xxhash64(doc_id), text")
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), FOLDS).alias("fold")
    return materialize(
        sample.select("doc_id", "text", "toxic", fold), "toxicity-sample"
    )


def _compute_feature_lists(lexicons: Lexicons, texts: pa.Array) -> pa.Array:
    features = extract_dense_features(texts, lexicons)
    return pa.ListArray.from_arrays(
        np.arange(len(features) + 1) * features.shape[1], features.ravel()
    )
