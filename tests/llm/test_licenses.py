"""Tests that the license scan finds all exact phrase matches as well as lightly edited notices."""

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.license_templates import LICENSE_NOTICES, Template
from tallyhouse.llm.licenses import with_license_spans
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)

BASE_LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def spans(rows: list) -> list[list[tuple]]:
    return [
        [
            (span.start, span.end, span.label, round(span.similarity, 2))
            for span in row.license_spans
        ]
        for row in rows
    ]


def test_sample_scan_matches_brute_force_without_python_udfs(
    spark, sample, sample_rows, capsys
):
    scan_df = queries.license_scan(spark, sample)
    rows_by_id = {row.doc_id: row for row in scan_df.collect()}
    for doc in sample_rows("documents"):
        row, occurrences = rows_by_id.pop(
            doc["doc_id"]
        ), brute_force.find_phrase_occurrences(doc["text"], BASE_LICENSE_PHRASES)
        starts = [start for start, _ in occurrences] or [None]
        labels = sorted({label for _, label in occurrences})
        num_words = len(brute_force.tokenize_alphanumeric(doc["text"]))
        assert row[1:6] == (
            num_words,
            len(occurrences),
            starts[0],
            starts[-1],
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and row.score == bool(
            row.labels
        )
        assert ("mit" in row.labels) == bool(
            brute_force.find_phrase_occurrences(doc["text"], {"mit license": "mit"})
        )
    scan_df.explain()
    plan = capsys.readouterr().out
    assert not rows_by_id and not any(
        node in plan for node in ("Python", "Arrow", "ExistingRDD", "NestedLoop")
    )


def test_computes_spans_independently_for_each_edge_case_row(spark):
    rows = [
        (1, "CC-BY, cc by", "a"),
        (1, "x General Public\nLICENSE", "b"),
        *[(None, "\x00all\x7f_rights\\reserved", "c")] * 2,
        (2, generate_text(0, 100_000) + " cc by", "d"),
        (3, "acc by cc byé all rights general license", "e"),
        (4, None, "f"),
        (5, "", "g"),
    ]
    actual = (
        with_license_spans(with_colliding_columns(documents(spark, rows)))
        .orderBy("lang")
        .collect()
    )
    assert spans(actual) == [
        [(0, 2, "cc-by", 1), (2, 4, "cc-by", 1)],
        [(1, 4, "gpl", 1)],
        *[[(0, 3, "reserved", 1)]] * 2,
        [(100_000, 100_002, "cc-by", 1)],
        *[[]] * 3,
    ]
    assert_columns_preserved(actual)


def test_merges_adjacent_diagonals_and_verifies_spans(spark):
    words = generate_text(1, 20).split()
    texts = [
        ["intro", *words[:8], "two", "more", *words[8:]],
        [*words[:5], *words[6:12], "other", *words[13:]],
        [*words, *words],
        words[:15],
        [*words[10:], *words[:10]],
        [*words[:10], *["filler"] * 5, *words[10:]],
        ["la"] * 5,
    ]
    docs_df = documents(
        spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    )
    templates = [
        Template("notice", " ".join(words), 0.8),
        Template("song", "la la la la"),
    ]
    assert spans(
        with_license_spans(docs_df, templates).orderBy("doc_id").collect()
    ) == [
        [(1, 23, "notice", 0.9)],
        [(0, 19, "notice", 0.9)],
        [(0, 20, "notice", 1), (20, 40, "notice", 1)],
        *[[]] * 3,
        [(0, 4, "song", 1), (1, 5, "song", 1)],
    ]


def test_detects_each_known_notice_with_one_word_changed(spark):
    edited_texts = [
        " ".join(
            "thing" if i == 9 else word for i, word in enumerate(notice.text.split())
        )
        for notice in LICENSE_NOTICES
    ]
    actual = (
        with_license_spans(documents(spark, enumerate(edited_texts)), LICENSE_NOTICES)
        .orderBy("doc_id")
        .collect()
    )
    assert [[span.label for span in row.license_spans] for row in actual] == [
        [notice.label] for notice in LICENSE_NOTICES
    ]


def test_handles_empty_input_and_rejects_template_without_words(spark):
    assert with_license_spans(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        with_license_spans(documents(spark, []), [Template("none", "...")])
