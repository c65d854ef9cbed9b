"""Tests that token IDs read from the store exactly match the tokenizer output. Corrupted blocks are synthetic."""

import zlib
from itertools import accumulate
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import queries, recipe, tokenizing
from tallyhouse.llm.rans import RansCodec, scale_frequencies
from tallyhouse.llm.token_store import TokenStore, write_token_store
from tallyhouse.storage.folder import Folder
from tests.llm.corpus import documents, generate_text, with_colliding_columns
from tests.support.faults import Stopped
from tests.support.tables import values


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(recipe.get_tokenizer_path()))
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


@pytest.fixture(scope="module")
def encoder():
    return tokenizing.TextEncoder(recipe.get_tokenizer_path().read_text(), end_id=1)


def test_sample_round_trips(spark, sample, sample_rows, ids_of):
    token_ids_by_doc = {
        row["doc_id"]: ids_of(row["text"])
        for row in sorted(sample_rows("documents"), key=lambda doc: doc["doc_id"])
    }
    starts = accumulate(map(len, token_ids_by_doc.values()), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, ids), start in zip(token_ids_by_doc.items(), starts)
    ]
    assert values(queries.token_export(spark, sample)) == expected


def test_edge_case_rows_round_trip_across_shards_and_blocks(spark, tmp_path, ids_of):
    rows = [(-5, None), (0, ""), (1, generate_text(0, 20_000)), *[(2, "Twice.")] * 400]
    rows += [
        *((n, generate_text(n, 50)) for n in range(3, 99)),
        (None, "no id <|endoftext|>"),
    ]
    docs_df = with_colliding_columns(documents(spark, rows[::-1]))
    write_token_store(
        docs_df,
        str(tmp_path),
        recipe.get_tokenizer_path(),
        1,
        shard_tokens=10_000,
        block_tokens=1000,
    )

    store = TokenStore(spark, str(tmp_path))
    expected = [ids_of(text) for _, text in rows]
    stored_rows = store.documents().orderBy("start").collect()
    assert [(row.doc_id, bytes(row.ids)) for row in stored_rows] == [
        (input_row[0], ids.tobytes()) for input_row, ids in zip(rows, expected)
    ]
    assert [*(row.start for row in stored_rows), store.n_tokens] == list(
        accumulate(map(len, expected), initial=0)
    )
    token_slice = values(store.tokens(100, store.n_tokens - 7))
    assert (
        b"".join(ids for _, ids in token_slice)
        == np.concatenate(expected)[100:-7].tobytes()
    )
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, str(tmp_path), recipe.get_tokenizer_path(), 1)


def test_uncommitted_store_is_rejected_and_empty_input_writes_empty_store(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError):
        TokenStore(spark, str(tmp_path))
    store = write_token_store(
        documents(spark, []), str(tmp_path), recipe.get_tokenizer_path(), 1
    )
    assert (store.n_tokens, store.documents().collect()) == (0, [])


def test_retrying_interrupted_write_leaves_no_stale_tokens(spark, tmp_path, ids_of):
    with patch.object(Folder, "publish_json", side_effect=Stopped), pytest.raises(
        Stopped
    ):
        write_token_store(
            documents(spark, [(1, "the first try")]),
            str(tmp_path),
            recipe.get_tokenizer_path(),
            1,
        )
    store = write_token_store(
        documents(spark, [(2, "once more")]),
        str(tmp_path),
        recipe.get_tokenizer_path(),
        1,
    )
    assert values(store.documents().select("doc_id", "ids")) == [
        (2, ids_of("once more").tobytes())
    ]


@settings(database=None, deadline=None)
@given(
    texts=st.lists(
        st.text("aAsΣİé\u0301'.,!7 \t\n\x0b\x1c\u00a0\U0001f600", max_size=30),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert encoder.by_word
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        ids_of(text).astype("<u2").tobytes() for text in texts
    ]


def test_word_cache_eviction_does_not_affect_encoding(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 100)
    for text in (generate_text(1, 200), generate_text(2, 200), generate_text(1, 200)):
        assert (
            encoder.encode(pa.array([text]))[0].as_py()
            == ids_of(text).astype("<u2").tobytes()
        )


def test_whitespace_preserving_tokenizer_encodes_full_text():
    tokenizer_json = (
        recipe.get_tokenizer_path().with_name("byte_bpe_50k.json").read_text()
    )
    text = "Two  spaces,\nand a line."
    expected = np.array(
        [*Tokenizer.from_str(tokenizer_json).encode(text).ids, 70_000], "<u4"
    )
    assert (
        tokenizing.TextEncoder(tokenizer_json, 70_000)
        .encode(pa.array([text]))[0]
        .as_py()
        == expected.tobytes()
    )


@pytest.mark.parametrize(
    ("size", "alphabet"),
    [(0, 5), (1, 5), (257, 1), (70_000, 100_000), (1_200_000, 3000)],
)
def test_block_supports_full_and_range_decoding(size, alphabet):
    ids = np.random.default_rng(size).zipf(1.3, size) % alphabet
    codec = RansCodec(scale_frequencies(np.bincount(ids, minlength=alphabet)))
    block = codec.encode(ids)
    assert np.array_equal(codec.decode(block), ids)
    assert np.array_equal(
        codec.decode(block, size // 2, size - size // 9),
        ids[size // 2 : size - size // 9],
    )


def test_codec_compresses_near_entropy_and_detects_corruption():
    ids = np.random.default_rng(0).zipf(1.1, 500_000) % 20_000
    counts = np.bincount(ids)
    codec = RansCodec(scale_frequencies(counts))
    entropy_bytes = -np.log2(counts[ids] / len(ids)).sum() / 8
    block = codec.encode(ids)
    assert len(block) < 1.04 * entropy_bytes
    for corrupted_block in (
        block[:-1],
        block[:999] + bytes([block[999] ^ 1]) + block[1000:],
        b"",
    ):
        with pytest.raises(ValueError, match="checksum"):
            codec.decode(corrupted_block)
    with pytest.raises(ValueError, match="another frequency table"):
        RansCodec(scale_frequencies(counts[::-1])).decode(block)
