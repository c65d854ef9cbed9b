"""Tests for the toxicity model and its components. All insults and labels are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.boosting import fit_isotonic, fit_trees
from tallyhouse.llm.toxicity import fit_toxicity_model, remove_toxic, toxicity
from tallyhouse.llm.toxicity_features import (
    INSULTS,
    extract_dense_features,
    distinct_terms,
)
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    generate_text,
    table,
    with_colliding_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def rude(seed: int) -> str:
    return f"{generate_text(seed, 20)} zorblax {generate_text(-seed, 20)} {['grubnik', 'snarfle'][seed % 2]}"


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on texts with synthetic insults, including many near-duplicates of one toxic gardening text."""
    rows = [
        (n, rude(n) if n % 5 == 0 else generate_text(n, 20 + n % 40), int(n % 5 == 0))
        for n in range(1, 400)
    ]
    rows += [
        (n, f"gardening {rude(1000)} {generate_text(1001, 200)} {n}", 1)
        for n in range(1000, 1200)
    ]
    edge_case_rows = [
        rows[0],
        (None, rude(1), 0),
        (2000, None, 0),
        (2001, "", 0),
        (2002, "unlabelled", None),
        (2003, "other", 7),
    ]
    docs_df = with_colliding_columns(
        documents(spark, [row[:2] for row in rows + edge_case_rows])
    )
    return fit_toxicity_model(
        docs_df,
        table(
            spark,
            LABELS_SCHEMA,
            [*((row[0], row[2]) for row in rows + edge_case_rows), (3000, 1)],
        ),
    )


def test_predicts_held_out_sample_labels(spark, samples):
    sample_dir = str(samples / "sf0.1")
    scores_pdf = queries.toxicity_scores(spark, sample_dir).toPandas()
    assert (
        scores_pdf.score.between(0, 1).all()
        and (scores_pdf.predicted == (scores_pdf.score >= 0.5)).all()
    )
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        spark.read.parquet(f"{sample_dir}/labels.parquet").toPandas()
    )
    assert held_out_pdf[held_out_pdf.toxic == 1].predicted.mean() >= 0.93
    assert held_out_pdf[held_out_pdf.toxic == 0].predicted.mean() <= 0.005


def test_scores_edge_case_rows_on_full_text_and_preserves_columns(spark, model):
    long_text = generate_text(1, 100_000) + " " + " ".join(map(rude, range(8_000)))
    obfuscated_text = rude(7).replace("zorblax", "Z0RBL@X!")
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, obfuscated_text),
        (4, obfuscated_text),
        (None, f"gardening {generate_text(5000, 30)}"),
    ]
    non_toxic_rows = remove_toxic(
        with_colliding_columns(documents(spark, rows)), model
    ).collect()
    assert [row.doc_id for row in non_toxic_rows] == [1, 2, None]
    assert_columns_preserved(non_toxic_rows)
    assert remove_toxic(documents(spark, []), model).collect() == []


def test_near_duplicates_do_not_add_terms_to_strongest_lexicon(model):
    assert model.lexicons[-1] == sorted([*INSULTS, "grubnik", "snarfle", "zorblax"])


def test_scores_are_zero_without_training_labels(spark):
    docs_df = documents(spark, [(1, "you idiot")])
    model = fit_toxicity_model(docs_df, table(spark, LABELS_SCHEMA, []))
    assert docs_df.select(toxicity(F.col("text"), model)).first()[0] == 0


def test_extracts_dense_features_from_short_text():
    features = extract_dense_features(
        pa.array(["YOU are an 1d10t!", "", "idiot"]), [["idiot"]]
    )
    expected = [
        1,
        1 / 4,
        1,
        1 / 4,
        1 / 4,
        1 / 4,
        1 / 4,
        1 / 4,
        1 / 4,
        3 / 17,
        1 / 17,
        0,
        1 / 17,
        4,
    ]
    assert features.tolist() == [
        pytest.approx(expected),
        [0] * 14,
        [1, 1, 1, *[0] * 10, 1],
    ]


def test_stem_matches_all_word_forms():
    texts = pa.array(["Zorbla zorbla zorbl ah", ""])
    form_counts = [
        {entry["term"]: entry["forms"] for entry in entries}
        for entries in distinct_terms(texts).to_pylist()
    ]
    assert form_counts == [
        {"zorbla": 1, "zorbl": 1, "ah": 1, "zorb-": 2, "zorbl-": 2, "zorbla-": 1},
        {},
    ]
    assert distinct_terms(texts[1:]).to_pylist() == [[]]
    assert extract_dense_features(texts, [["zorbl-"]])[0, :3].tolist() == [3, 3 / 4, 2]


def test_learns_foreign_language_insults_from_few_examples(spark):
    def generate_foreign_toxic_text(seed: int) -> str:
        return f"{generate_text(seed, 40)} " + " ".join(
            f"zorbl{suffix}" for suffix in generate_text(-seed, 3).split()
        )

    toxic_texts = [
        *map(generate_foreign_toxic_text, range(1, 6)),
        *(f"{generate_text(n, 40)} stupid pathetic moron" for n in range(6, 30)),
    ]
    rows = [
        (
            n,
            toxic_texts[n] if n < len(toxic_texts) else generate_text(100 + n, 43),
            int(n < len(toxic_texts)),
        )
        for n in range(300)
    ]
    labelled_df = table(spark, "doc_id long, text string, toxic int", rows)
    model = fit_toxicity_model(labelled_df.drop("toxic"), labelled_df.drop("text"))
    assert (
        min(
            model.scores(
                pa.array(map(generate_foreign_toxic_text, range(1000, 1020)))
            ).to_pylist()
        )
        >= 0.5
    )
    assert (
        max(
            model.scores(
                pa.array(generate_text(n, 43) for n in range(1000, 1020))
            ).to_pylist()
        )
        < 0.5
    )


def test_trees_separate_small_minority_class():
    labels = (np.arange(60) < 7).astype(int)
    features = labels[:, None].astype(float)
    assert (
        (fit_trees(features, labels, trees=50, depth=3).margins(features) > 0) == labels
    ).all()


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 3))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)).astype(int)
    trees = fit_trees(features[:2000], labels[:2000], trees=30, depth=3)
    assert np.mean((trees.margins(features[2000:]) > 0) == labels[2000:]) > 0.97


def test_isotonic_calibration_pools_adjacent_violators_and_ties():
    calibration = fit_isotonic(np.array([1.0, 2, 3, 3, 4]), np.array([0, 1, 0, 0, 1]))
    assert calibration.apply(np.array([0, 2, 3, 9])) == pytest.approx(
        [0, 1 / 3, 1 / 3, 1]
    )
