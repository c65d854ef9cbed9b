"""Tests that substring deduplication removes the same bytes as a brute-force scan of all earlier windows."""

import hashlib
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.repeats import remove_repeats
from tallyhouse.llm.suffix_sort import DEFAULT_BASE, sort_suffixes
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_text, with_colliding_columns
from tests.support.tables import settings


def collect_by_document(df) -> dict:
    return {
        row.doc_id: (list(map(tuple, row.removed)), bytes(row.kept))
        for row in df.collect()
    }


def test_sample_matches_brute_force(spark, sample, sample_rows):
    texts = {row["doc_id"]: row["text"] for row in sample_rows("documents")}
    expected = {}
    for doc_id, (spans, retained_bytes) in brute_force.remove_duplicate_substrings(
        texts, 100
    ).items():
        removed_byte_count = sum(end - start for start, end in spans)
        expected[doc_id] = (
            len(texts[doc_id].encode()),
            removed_byte_count,
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
    assert {
        row[0]: row[1:] for row in queries.substring_dedup(spark, sample).collect()
    } == expected


@pytest.mark.parametrize(("length", "crowded_from"), [(12, 10**6), (12, 40), (1, 2)])
def test_skewed_anchors_and_batch_boundaries_do_not_affect_result(
    spark, length, crowded_from
):
    rng = Random(length)
    texts = {
        rng.randrange(-(10**12), 10**12): "".join(
            rng.choices("abé", k=rng.randrange(150))
        )
        for _ in range(60)
    }
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        actual = collect_by_document(
            remove_repeats(documents(spark, texts.items()), length, crowded_from)
        )
    assert actual == brute_force.remove_duplicate_substrings(texts, length)


def test_handles_edge_case_rows_boundary_lengths_and_long_texts(spark):
    passage = generate_text(1, 40)[:100]
    long_text = generate_text(2, 40_000)
    texts = {
        1: passage,
        2: f"({passage[:99]})",
        3: f"<{passage}>",
        4: passage[:50],
        5: passage[50:],
        6: None,
        7: "",
        8: "z" * 30_000,
        9: long_text + "|" + long_text[-150:],
    }
    rows = [
        *texts.items(),
        (1, passage),
        (3, "!" + long_text[:200]),
        (None, long_text[:300]),
    ]
    actual = collect_by_document(
        remove_repeats(with_colliding_columns(documents(spark, rows)))
    )
    assert actual == brute_force.remove_duplicate_substrings(texts, 100)
    assert [doc_id for doc_id in sorted(actual) if actual[doc_id][0]] == [3, 8, 9]
    assert (actual[3], actual[8][1]) == (([(1, 101)], b"<>"), b"z")


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


# With base 1, the hash is just the sum of the bytes, which forces frequent collisions.
@pytest.mark.parametrize("base", [DEFAULT_BASE, 1])
@hypothesis_settings(database=None, deadline=None, max_examples=60)
@given(text=st.text("abc", min_size=1, max_size=80), depth=st.integers(1, 90))
def test_suffix_sort_is_stable_despite_hash_collisions(base, text, depth):
    data = np.frombuffer(text.encode(), np.uint8)
    starts = np.arange(len(text))
    order, is_duplicate = sort_suffixes(
        data, starts, np.minimum(depth, len(text) - starts), np.array([len(text)]), base
    )
    suffixes = [text[start : start + depth] for start in order]
    assert order.tolist() == sorted(
        range(len(text)), key=lambda start: text[start : start + depth]
    )
    assert is_duplicate.tolist() == [
        i > 0 and suffixes[i - 1] == suffix for i, suffix in enumerate(suffixes)
    ]
