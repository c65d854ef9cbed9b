"""Hashing of shingles (overlapping word n-grams)."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from tallyhouse.llm.arrays import counts_to_offsets, concat_ranges
from tallyhouse.llm.text import (
    WHITESPACE_DELIMITED_WORD,
    to_flat_bytes,
    append_suffix,
    map_texts,
    split_words,
)

# Matches the seed of Spark's ``xxhash64``, so shingle hashes can be reproduced in SQL.
SEED = 42

_HASH_BATCH_SIZE = 2**12


def hash_shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of every shingle, including duplicates, and the shingle count per text.

    A shingle is ``shingle_words`` ASCII-lowercased words joined by spaces. A text with fewer words
    produces one shingle, and a text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts), WHITESPACE_DELIMITED_WORD)
    data, offsets = to_flat_bytes(append_suffix(words.values, b" "))
    width = np.minimum(words.counts, shingle_words)
    counts = np.where(width > 0, words.counts - width + 1, 0)
    first_words = concat_ranges(words.bounds[:-1], counts)
    starts = offsets[first_words]
    ends = offsets[first_words + np.repeat(width, counts)] - 1
    buffer = data.tobytes()
    hashes = np.empty(len(first_words), np.uint64)
    for batch_start in range(0, len(first_words), _HASH_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _HASH_BATCH_SIZE)
        shingles = [
            buffer[start:end]
            for start, end in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        hashes[batch] = np.frombuffer(
            b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED))), ">u8"
        )
    return hashes, counts


def smallest_shingle_hashes(text: Column, shingle_words: int, count: int) -> Column:
    """Return an array of the text's ``count`` smallest shingle hashes.

    Shorter arrays are padded by cycling through the hashes, or with zeros if the text has no shingles.
    """
    return map_texts(
        text, partial(_compute_smallest_hashes, shingle_words, count), "array<long>"
    )


def _compute_smallest_hashes(
    shingle_words: int, count: int, texts: pa.Array
) -> pa.Array:
    hashes, counts = hash_shingles(texts, shingle_words)
    hashes_by_text = np.split(hashes.view(np.int64), counts_to_offsets(counts)[1:-1])
    return pa.array(
        [np.resize(np.sort(text_hashes), count) for text_hashes in hashes_by_text],
        pa.list_(pa.int64()),
    )
