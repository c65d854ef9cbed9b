"""Tests that source mixing deterministically meets each source's target size."""

from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.mixing import (
    fixed_weights,
    mix,
    repeating_weights,
    with_copy_counts,
)
from tests.llm import brute_force
from tests.llm.corpus import assert_columns_preserved, documents, with_colliding_columns


def test_each_sample_source_is_within_half_a_document_of_target(
    spark, sample, sample_rows
):
    word_counts = {
        row["doc_id"]: len(brute_force.tokenize_whitespace(row["text"]))
        for row in sample_rows("documents")
    }
    mix_pdf = queries.source_mix(spark, sample).toPandas()
    assert (
        dict(zip(mix_pdf.doc_id, mix_pdf["size"])) == word_counts
        and (mix_pdf.taken <= 2 * mix_pdf["size"]).all()
    )

    sizes = mix_pdf.groupby("source")["size"].sum().to_dict()
    targets = brute_force.mix_targets(
        sizes, dict(zip(sorted(sizes), cycle([3, 1, 2]))), 1.5, 2
    )
    for source, source_pdf in mix_pdf.groupby("source"):
        assert set(source_pdf.source_size) == {sizes[source]} and list(
            set(source_pdf.target)
        ) == [pytest.approx(targets[source])]
        assert (
            abs(source_pdf.taken.sum() - targets[source])
            <= source_pdf["size"].max() / 2
        )


def test_samples_have_exact_sizes_and_are_nested_regardless_of_partitioning(spark):
    def sample_documents(fraction: float, num_partitions: int) -> set[tuple]:
        ids_df = spark.range(0, 30_000, 1, num_partitions)
        docs_df = ids_df.selectExpr(
            "id AS doc_id",
            "'' AS text",
            "if(id % 3 = 0, 'hot', string(id % 2)) AS source",
        )
        copy_counts_df = with_copy_counts(
            docs_df, fixed_weights({"hot": 3, "1": 1}), fraction, 1, size=F.lit(1)
        )
        return set(
            map(
                tuple,
                copy_counts_df.where("copies > 0").select("source", "doc_id").collect(),
            )
        )

    small_sample = sample_documents(0.1, 2)
    large_sample = sample_documents(0.2, 5)
    assert Counter(source for source, _ in small_sample) == {"hot": 2250, "1": 750}
    assert small_sample < large_sample and len(large_sample) == 6000


def test_redistributes_excess_from_capped_sources_and_counts_edge_case_rows(spark):
    rows = [
        (1, "one two", None, "B"),
        *[(None, "a\tb\x0bc\u00a0d", None, "a")] * 2,
        (2, None, None, "b"),
        (3, "", None, "b"),
        (4, "word " * 199_992, None, None),
    ]
    result_rows = with_copy_counts(
        with_colliding_columns(documents(spark, rows)),
        repeating_weights([3, 1, 2]),
        1.5,
        2,
    ).collect()
    assert [
        (row.size, row.source_size, row.target, row.copies) for row in result_rows
    ] == [
        (2, 2, 4, 2),
        *[(3, 6, 12, 2)] * 2,
        *[(0, 0, 0, 0)] * 2,
        (199_992, 199_992, pytest.approx(299_984), 1),
    ]
    assert_columns_preserved(result_rows, "size", "copies")


def test_mix_repeats_whole_rows_and_includes_document_on_tie(spark):
    docs_df = with_colliding_columns(
        documents(spark, [(1, "one two", "aa", "a"), (2, "", "aa", "b")])
    )
    mixed_df = mix(docs_df, fixed_weights({"a": 1}), 1.5, 2)
    rows = mixed_df.collect()
    assert mixed_df.columns == docs_df.columns and [row.doc_id for row in rows] == [
        1,
        1,
    ]
    assert_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        with_copy_counts(documents(spark, []), repeating_weights([1]), 1.5, 2).collect()
        == []
    )
