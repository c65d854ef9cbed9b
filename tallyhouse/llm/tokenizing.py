"""Convert text to token ids using a tokenizer file from the ``tokenizers`` library."""

import os
import string
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from tallyhouse.llm.text import (
    WHITESPACE_DELIMITED_WORD,
    Words,
    to_flat_bytes,
    append_suffix,
    from_flat_bytes,
    is_any_of,
    map_texts,
    split_words,
    slice_texts,
)

# A worker evicts a quarter of its cached words once they exceed this size.
_CACHE_BYTES = 14_000_000
# Bytes of text per word cache lookup and per call to the tokenizer.
_BYTES_PER_LOOKUP = 20_000_000
_BYTES_PER_CALL = 4_000
# Per-word encoding is enabled only if it matches full-text encoding on this text.
_PROBE_TEXT = "  It's one, two.\n\nThree\t(4.5),  été... _a_ - b. "


class TextEncoder:
    """Encodes each text as little-endian token ids, appending ``end_id`` but adding no other special tokens.

    A tokenizer that uses an end-of-word suffix and drops whitespace encodes a word the same way in any
    context. For such tokenizers, each distinct word is encoded once and cached.
    """

    def __init__(self, definition: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.id_count = max(end_id, *vocabulary.values()) + 1
        self.id_type = np.dtype("<u2" if self.id_count <= 2**16 else "<u4")
        self._end = np.array([end_id], self.id_type).tobytes()

        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(self.id_count, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_binary())
        probe = pa.array([_PROBE_TEXT])
        self.by_word = bool(suffix) and self._word_by_word(probe).equals(
            self._whole(probe)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text as one binary value."""
        ids = self._word_by_word(texts) if self.by_word else self._whole(texts)
        return append_suffix(ids, self._end).cast(pa.binary())

    def _whole(self, texts: pa.Array) -> pa.Array:
        ids = []
        for batch in slice_texts(texts, _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            )
            ids += [
                np.array(encoding.ids, self.id_type).tobytes() for encoding in encodings
            ]
        return pa.array(ids, pa.large_binary())

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        batches = [
            (words.values.dictionary_encode(), words.bounds)
            for words in map(_pre_tokenize, slice_texts(texts))
        ]
        ids = []
        for (encoded, word_offsets), ids_by_word in zip(
            batches, self._ids_of([encoded.dictionary for encoded, _ in batches])
        ):
            data, byte_offsets = to_flat_bytes(ids_by_word.take(encoded.indices))
            ids.append(
                from_flat_bytes(data, byte_offsets[word_offsets], pa.large_binary())
            )
        return pa.concat_arrays(ids)

    def _ids_of(self, vocabularies: list[pa.Array]) -> Iterator[pa.Array]:
        """Yield the token ids of the words in each vocabulary, encoding any cache misses first."""
        if self._known_words.nbytes > _CACHE_BYTES:
            # Keep the oldest entries, since the words seen first tend to be the most frequent.
            retained_indices = np.arange(len(self._known_words) * 3 // 4)
            self._known_words, self._known_ids = self._known_words.take(
                retained_indices
            ), self._known_ids.take(retained_indices)
        word_arrays = [self._known_words, *vocabularies]
        encoded = pa.concat_arrays(word_arrays).dictionary_encode()
        new_words = encoded.dictionary[len(self._known_words) :]
        is_alpha = pc.utf8_is_alpha(new_words).to_numpy(zero_copy_only=False)
        alpha_ids = map(
            self._plain_words, slice_texts(new_words.filter(is_alpha), _BYTES_PER_CALL)
        )
        alpha_first_ids = pa.concat_arrays(
            [*alpha_ids, self._whole(new_words.filter(~is_alpha))]
        )
        new_ids = alpha_first_ids.take(np.argsort(np.argsort(~is_alpha, kind="stable")))
        self._known_words, self._known_ids = encoded.dictionary, pa.concat_arrays(
            [self._known_ids, new_ids]
        )
        for start, end in pairwise(accumulate(map(len, word_arrays))):
            yield self._known_ids.take(encoded.indices[start:end])

    def _plain_words(self, words: pa.Array) -> pa.Array:
        """Encode alphabetic words as one text for speed, splitting at end-of-word tokens if there is one per word."""
        joined = to_flat_bytes(append_suffix(words, b" "))[0].tobytes().decode()
        ids = np.array(
            self._tokenizer.encode_batch_fast([joined], add_special_tokens=False)[
                0
            ].ids,
            self.id_type,
        )
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(word_ends) != len(words):
            return self._whole(words)
        return from_flat_bytes(
            ids, np.append(0, word_ends) * ids.itemsize, pa.large_binary()
        )


def _pre_tokenize(texts: pa.Array) -> Words:
    """Split texts on whitespace, treating a trailing period or comma after an ASCII letter as a separate word."""
    words = split_words(texts, WHITESPACE_DELIMITED_WORD)
    data, offsets = to_flat_bytes(words.values)
    last_byte_offsets = offsets[1:] - 1
    follows_letter = (np.diff(offsets) > 1) & is_any_of(
        data[last_byte_offsets - 1], string.ascii_letters
    )
    split_indices = np.flatnonzero(
        follows_letter & is_any_of(data[last_byte_offsets], ".,")
    )
    values = from_flat_bytes(
        data,
        np.insert(offsets, split_indices + 1, last_byte_offsets[split_indices]),
        pa.large_string(),
    )
    return Words(values, words.bounds + np.searchsorted(split_indices, words.bounds))


class Tokenization:
    """Reads a tokenizer file on the driver and broadcasts it to the executors."""

    def __init__(self, spark: SparkSession, tokenizer_file: str | Path, end_id: int):
        settings = {
            "definition": Path(tokenizer_file).read_text(encoding="utf-8"),
            "end_id": end_id,
        }
        encoder = TextEncoder(**settings)
        self.id_count = encoder.id_count
        self.id_type = encoder.id_type
        self._shared = spark.sparkContext.broadcast({"settings": settings})

    def ids(self, text: Column) -> Column:
        """Return the full text's token ids plus the end id, as bytes of ``id_type``. Null is treated as empty text."""
        return map_texts(
            text, partial(_encode, self._shared), "binary", _BYTES_PER_LOOKUP
        )


def _encode(shared: Broadcast, texts: pa.Array) -> pa.Array:
    # A worker reuses its copy of a broadcast value across tasks, so the encoder's word cache persists too.
    worker_state = shared.value
    if "encoder" not in worker_state:
        # A task has one core, but by default the library starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        worker_state["encoder"] = TextEncoder(**worker_state["settings"])
    return worker_state["encoder"].encode(texts)
