"""Tests that each stage's results propagate to the token store. The corpus, insults and benchmark are synthetic."""

from unittest.mock import Mock, patch

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm import recipe
from tallyhouse.llm.token_store import TokenStore
from tallyhouse.storage.scratch import materialize
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    generate_text,
    table,
    with_colliding_columns,
)
from tests.support.faults import Stopped

CLEAN_DOCS = {n: generate_text(n, 60) for n in range(100)} | {
    100: generate_text(100, 30_000),
    101: None,
    None: generate_text(102, 60),
}
TOXIC_DOCS = {
    n: f"{generate_text(n, 30)} you stupid idiot {generate_text(-n, 30)}"
    for n in range(200, 240)
}
DUPLICATE_DOCS = {
    300: CLEAN_DOCS[0].upper(),
    301: CLEAN_DOCS[100] + " with an ending",
    302: "",
}
CONTAMINATED_DOCS = {400: f"{generate_text(400, 30)} {generate_text(999, 12)}"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS
    rows = [
        (doc_id, text, None, [None, "a", "b"][i % 3])
        for i, (doc_id, text) in enumerate(texts.items())
    ]
    labels = [
        (doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in [*CLEAN_DOCS, *TOXIC_DOCS]
    ]
    with_colliding_columns(documents(spark, [*rows, rows[1]])).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    table(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    table(
        spark, "item_id long, text string", [(1, generate_text(999, 40))]
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_filter_stage_drops_only_its_target_documents(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    expected_ids_per_stage = [
        [*CLEAN_DOCS, 1, *DUPLICATE_DOCS, *CONTAMINATED_DOCS],
        [*CLEAN_DOCS, *CONTAMINATED_DOCS],
        [*CLEAN_DOCS],
    ]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_per_stage
    ):
        filtered_df = materialize(stage(spark, docs_df, folder), name)
        rows = filtered_df.collect()
        assert filtered_df.columns == docs_df.columns
        assert sorted((row.doc_id for row in rows), key=str) == sorted(
            expected_ids, key=str
        )
        assert_columns_preserved(rows)
        docs_df = filtered_df


def test_full_run_writes_mixed_clean_documents_to_token_store(spark, folder, tmp_path):
    rows = sorted(
        corpus_pipeline.run(spark, folder, str(tmp_path)).collect(),
        key=lambda row: row.start,
    )
    tokenizer = Tokenizer.from_file(str(recipe.get_tokenizer_path()))
    doc_ids = [row.doc_id for row in rows]
    assert set(doc_ids) == set(CLEAN_DOCS) and max(map(doc_ids.count, CLEAN_DOCS)) == 2
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    for row in rows:
        assert np.frombuffer(row.ids, "<u4").tolist() == [
            *tokenizer.encode(CLEAN_DOCS[row.doc_id] or "").ids,
            1,
        ]
    assert TokenStore(spark, str(tmp_path)).n_tokens == sum(
        row.n_tokens for row in rows
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, folder, tmp_path, capsys
):
    store_path = str(tmp_path / "tokens")
    argv = [folder, store_path, "--work", str(tmp_path / "stages")]
    with patch.object(corpus_pipeline, "mix", side_effect=Stopped), pytest.raises(
        Stopped
    ):
        corpus_pipeline.main(argv)
    completed_steps = (
        "fit_toxicity_model",
        "remove_near_duplicates",
        "remove_contaminated",
    )
    with patch.multiple(
        corpus_pipeline,
        **dict.fromkeys(completed_steps, Mock(side_effect=AssertionError)),
    ):
        corpus_pipeline.main(argv)
        with pytest.raises(FileExistsError):
            corpus_pipeline.run(spark, folder, store_path)
    store = TokenStore(spark, store_path)
    assert {row.doc_id for row in store.documents().collect()} == set(CLEAN_DOCS)
    assert capsys.readouterr().out == f"{store.n_tokens} tokens in {store_path}\n"


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_every_stage_returns_no_rows_for_empty_input(spark, folder, name, stage):
    assert stage(spark, materialize(documents(spark, []), name), folder).collect() == []
