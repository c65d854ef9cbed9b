"""Tests that suffix array matching finds the same benchmark passages as brute-force n-gram comparison."""

import hashlib
from random import Random

import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.decontamination import remove_contaminated, with_benchmark_matches
from tallyhouse.llm.suffix_array import SuffixArray
from tallyhouse.llm.text import ALPHANUMERIC_WORD, split_words
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    generate_text,
    table,
    with_colliding_columns,
)
from tests.support.tables import values

ITEMS_SCHEMA = "item_id long, text string"


def test_sample_contamination_matches_brute_force(spark, sample, sample_rows):
    docs = sample_rows("documents")
    items = [(row["item_id"], row["text"]) for row in sample_rows("benchmark")]
    expected = {}
    for doc, (num_words, num_matched, item_ids) in zip(
        docs,
        brute_force.compute_contamination([doc["text"] for doc in docs], items, 10),
    ):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected[doc["doc_id"]] = (
            num_words,
            num_matched,
            len(item_ids),
            digest,
            num_matched > 0,
        )
    assert {
        row[0]: row[1:]
        for row in queries.benchmark_contamination(spark, sample).collect()
    } == expected
    assert any(contaminated for *_, contaminated in expected.values())


@pytest.mark.parametrize("block_bytes", [10**6, 200])
def test_small_vocabulary_matches_brute_force_for_any_block_size(spark, block_bytes):
    rng = Random(0)

    def generate_random_text(min_words: int, max_words: int) -> str:
        return " ".join(
            rng.choices(["a", "A,", "b", "é", "É"], k=rng.randint(min_words, max_words))
        )

    texts = [generate_random_text(0, 40) for _ in range(80)]
    items = [(item_id, generate_random_text(3, 12)) for item_id in range(25)]
    docs_df = documents(spark, enumerate(texts))
    benchmark_df = table(spark, ITEMS_SCHEMA, items)
    actual = values(
        with_benchmark_matches(docs_df, benchmark_df, 5, block_bytes),
        "doc_id",
        "n_words",
        "n_hit",
        "item_ids",
    )
    assert [row[1:] for row in actual] == brute_force.compute_contamination(
        texts, items, 5
    )


@pytest.mark.parametrize("window", [1, 4])
def test_overlapping_and_periodic_match_offsets_agree_with_brute_force(spark, window):
    rng = Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(60)] + [
        "a " * 30,
        "a b " * 20,
    ]
    items = [
        *enumerate(text[-30:] for text in texts[:8]),
        (8, "a " * 12),
        (9, "b a " * 25),
    ]
    actual = with_benchmark_matches(
        documents(spark, enumerate(texts)), table(spark, ITEMS_SCHEMA, items), window
    ).collect()
    expected = [
        brute_force.find_longest_matches(row.text, items, window) for row in actual
    ]
    assert [list(map(tuple, row.matches)) for row in actual] == expected


def test_long_match_extends_only_one_suffix():
    passage = generate_text(1, 3000)
    index = SuffixArray(
        split_words(
            pa.array([f"before {passage}", f"{passage} after"]), ALPHANUMERIC_WORD
        )
    )
    steps = list(
        index.match(
            split_words(pa.array([passage]), ALPHANUMERIC_WORD), exhaustive_up_to=10
        )
    )
    assert len(steps[9].starts) == 2991 and steps[-1].length == 3000
    assert all(
        step.starts.tolist() == [0] and step.high - step.low == 2 for step in steps[10:]
    )


def test_reports_longest_match_offsets_for_edge_case_rows(spark):
    words = generate_text(1, 30).split()
    items = [
        *[(7, " ".join(words))] * 2,
        (3, " ".join(words[:10])),
        (None, "No id"),
        (5, None),
        (6, "?"),
    ]
    rows = [
        (1, " ".join(words[:9])),
        (2, " ".join(words[9:18])),
        (3, "-".join(words[:10]).upper()),
        (4, generate_text(2, 400_000) + " " + " ".join(words[5:25])),
        *[(None, "there is no ID here")] * 2,
        (6, None),
        (7, ""),
    ]
    docs_df = with_colliding_columns(documents(spark, rows))
    benchmark_df = table(spark, ITEMS_SCHEMA, items)
    actual = with_benchmark_matches(docs_df, benchmark_df).collect()
    assert [
        (row.n_words, row.n_hit, row.item_ids, list(map(tuple, row.matches)))
        for row in actual
    ] == [
        *[(9, 0, [], [])] * 2,
        (10, 10, [3, 7], [(0, 10, 3, 0)]),
        (400_020, 20, [7], [(400_000, 20, 7, 5)]),
        *[(5, 2, [], [(2, 2, None, 0)])] * 2,
        *[(0, 0, [], [])] * 2,
    ]
    assert_columns_preserved(actual, "n_hit")
    clean_rows = remove_contaminated(docs_df, benchmark_df).collect()
    assert [row.doc_id for row in clean_rows] == [1, 2, 6, 7]
    assert_columns_preserved(clean_rows)


def test_handles_empty_benchmark_and_empty_corpus(spark):
    docs_df = documents(spark, [(1, "a b")])
    benchmark_df = table(spark, ITEMS_SCHEMA, [(1, "a")])
    assert values(
        with_benchmark_matches(docs_df, benchmark_df.limit(0)), "n_words", "n_hit"
    ) == [(2, 0)]
    assert with_benchmark_matches(docs_df.limit(0), benchmark_df).collect() == []
