"""Tests that language identification is fitted only on the training documents and scores the full text."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.byte_cnn import ByteCnn, split_into_windows, train_network
from tallyhouse.llm.language import fit_language_model, with_language
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support.tables import values

SYLLABLES = {"aa": "ka lo mi ne su", "bb": "sch tz ö ung ei", "cc": "да ро ми жи ту"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 40, SYLLABLES[lang]), lang)
        for n, lang in enumerate(list(SYLLABLES) * 10)
    ]
    edge_case_rows = [
        (None, None, "dd"),
        (90, "12 34", "ee"),
        (91, "no label", None),
        rows[0],
    ]
    return fit_language_model(
        with_colliding_columns(documents(spark, rows + edge_case_rows)), steps=60
    )


def test_predicts_language_of_held_out_sample_documents(spark, sample, sample_rows):
    true_labels = {row["doc_id"]: row["lang"] for row in sample_rows("documents")}
    rows = queries.language_id(spark, sample).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )


def test_classifies_edge_case_rows_and_preserves_columns(spark, model):
    # The long text starts in a different language from its dominant one.
    long_text = (
        generate_text(1, 2_000, SYLLABLES["aa"])
        + " "
        + generate_text(2, 400_000, SYLLABLES["bb"])
    )
    short_text = generate_text(3, 5, SYLLABLES["cc"])
    rows = [
        (1, None, "aa"),
        (2, ""),
        (3, "12 + 3 … €"),
        (4, long_text),
        (5, short_text, "aa"),
        (5, short_text),
        (None, short_text),
    ]
    predictions = with_language(
        with_colliding_columns(documents(spark, rows)), model
    ).collect()
    assert model.languages == ["aa", "bb", "cc"]
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "bb",
        "cc",
        "cc",
        "cc",
    ]
    assert [row.lang_score for row in predictions[:3]] == [0, 0, 0] and all(
        row.lang_score > 0.5 for row in predictions[3:]
    )
    assert_columns_preserved(predictions, "lang_pred")


def test_ties_resolve_to_first_language(spark, model):
    uniform_model = model._replace(network=ByteCnn(*map(np.zeros_like, model.network)))
    (row,) = with_language(documents(spark, [(1, "word")]), uniform_model).collect()
    assert (row.lang_pred, row.lang_score) == ("aa", pytest.approx(1 / 3))


def test_handles_empty_input_and_empty_training_set(spark, model):
    empty_df = documents(spark, [])
    assert with_language(empty_df, model).isEmpty()
    assert values(
        with_language(documents(spark, [(1, "word")]), fit_language_model(empty_df)),
        "lang_pred",
    ) == [("und",)]


def test_windows_cover_every_byte_once():
    texts = ["", "é" * 200, "x", "y" * 125]
    windows = split_into_windows(pa.array(texts))
    chunks = [bytes(row[:size]) for row, size in zip(windows.data, windows.sizes)]
    assert b"".join(chunks).decode() == "".join(texts) and windows.text.tolist() == [
        1,
        1,
        1,
        1,
        2,
        3,
    ]


def test_gradients_agree_with_finite_differences():
    texts = pa.array([generate_text(seed, 30)[:125] for seed in range(4)])
    classes = np.array([0, 1, 2, 0])
    network = ByteCnn(
        *(
            param.astype(np.float64)
            for param in train_network(texts, classes, steps=1, seed=0)
        )
    )
    windows = split_into_windows(texts).data
    rng = np.random.default_rng(0)

    def compute_loss(perturbed_network: ByteCnn) -> float:
        return -np.log(
            perturbed_network.probabilities(windows)[np.arange(4), classes]
        ).mean()

    for name, gradient in network.gradients(windows, classes)._asdict().items():
        step = 1e-4 * rng.normal(size=gradient.shape) * (gradient != 0)
        network_plus, network_minus = (
            network._replace(**{name: getattr(network, name) + sign * step})
            for sign in (1, -1)
        )
        assert (
            compute_loss(network_plus) - compute_loss(network_minus)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=0.05)
