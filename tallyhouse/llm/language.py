"""Language identification with a byte-level CNN trained on the corpus's own labels."""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.byte_cnn import ByteCnn, split_into_windows, train_network
from tallyhouse.llm.frames import attach, unique_column_name
from tallyhouse.llm.text import map_texts
from tallyhouse.storage.scratch import materialize

UNDETERMINED = "und"
_LETTER = r"\p{L}"


class LanguageModel(NamedTuple):
    """A classifier and its language labels in class index order. ``network`` is None if there are no labels."""

    languages: list[str]
    network: ByteCnn | None


def fit_language_model(
    docs: DataFrame,
    max_documents: int = 8000,
    excerpt_chars: int = 1000,
    steps: int = 600,
    seed: int = 0,
) -> LanguageModel:
    """Train a model that predicts ``lang`` from ``text``.

    Samples at most ``max_documents`` rows by a hash of ``doc_id`` and text, roughly balanced across
    languages, and takes an excerpt of ``excerpt_chars`` characters from each at a random offset. Rows
    with a null language or no letters are ignored, and duplicates count once. If no rows remain,
    returns a model with no languages.
    """
    sample = _sample_training_data(docs, max_documents, excerpt_chars, seed)
    if not sample.num_rows:
        return LanguageModel([], None)
    languages, classes = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    return LanguageModel(
        languages.tolist(),
        train_network(sample["text"].combine_chunks(), classes, steps, seed),
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``lang_score``, replacing any existing columns with those names.

    The full text is split into windows, and their probabilities are averaged, weighted by length.
    Ties are broken by the language's code point order. Null texts and texts without letters get ``und``
    with score 0, as do all texts if the model has no languages. Every row, including duplicates, is
    scored on its text alone, so no shuffle is needed. Empty input produces empty output.
    """
    pred_col = unique_column_name(docs, "language")
    df = docs.withColumn(
        pred_col,
        map_texts(
            F.col("text"),
            partial(_predict_language, model),
            "name string, score double",
        ),
    )
    return df.withColumns(
        {"lang_pred": F.col(pred_col)["name"], "lang_score": F.col(pred_col)["score"]}
    ).drop(pred_col)


def _sample_training_data(
    docs: DataFrame, max_documents: int, excerpt_chars: int, seed: int
) -> pa.Table:
    labelled = docs.where("lang IS NOT NULL").select("doc_id", "lang", "text")
    counts = materialize(
        labelled.groupBy("lang").agg(F.count("*").alias("documents")), "languages"
    )
    quota = max_documents / max(counts.count(), 1)

    # The sample key is uniformly distributed between 0 and the language's row count.
    sample_key = (F.xxhash64(F.lit(seed), "doc_id", "text") / 2.0**64 + 0.5) * F.col(
        "documents"
    )
    sampled = (
        attach(labelled, counts, lang=F.col("lang"))
        .withColumn("turn", sample_key)
        .where(F.col("turn") <= quota)
    )
    offset = F.pmod(
        F.xxhash64("text"), F.greatest(F.length("text") - excerpt_chars, F.lit(0)) + 1
    )
    excerpts = sampled.withColumn(
        "text", F.substring("text", offset.cast("int") + 1, excerpt_chars)
    )
    deduped = (
        excerpts.where(F.col("text").rlike(_LETTER))
        .groupBy("lang", "text")
        .agg(F.min("turn").alias("turn"))
    )
    return deduped.orderBy("turn", "lang", "text").limit(max_documents).toArrow()


def _predict_language(model: LanguageModel, texts: pa.Array) -> pa.Array:
    # Column 0 is "undetermined"; argmax selects it only when every language has probability 0.
    probs = np.zeros((len(texts), 1 + len(model.languages)))
    if model.languages:
        windows = split_into_windows(texts)
        np.add.at(
            probs[:, 1:],
            windows.text,
            model.network.probabilities(windows.data) * windows.sizes[:, None],
        )
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        probs[has_letter] /= probs[has_letter].sum(axis=1, keepdims=True)
        probs[~has_letter] = 0
    labels = pa.array([UNDETERMINED, *model.languages]).take(probs.argmax(axis=1))
    return pa.StructArray.from_arrays(
        [labels, pa.array(probs.max(axis=1))], ["name", "score"]
    )
