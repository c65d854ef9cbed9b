"""Word patterns, tokenization and byte-level helpers for batches of texts."""

import re
import string
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import counts_to_offsets, slices

# A run of characters other than ASCII whitespace.
WHITESPACE_DELIMITED_WORD = r"[^\x20\x09-\x0D]+"
# A run of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Maximum bytes of text a task processes at once. A longer text is processed on its own.
SLICE_BYTES = 2**21


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_lowercase_words(text: Column, pattern: str) -> Column:
    """Extract ASCII-lowercased words using one of this module's word patterns. Null gives an empty array.

    Translating separators to spaces and splitting is twice as fast as regex matching.
    """
    separators = "".join(
        character
        for character in map(chr, range(128))
        if not re.fullmatch(pattern, character)
    )
    normalized = F.translate(
        text,
        string.ascii_uppercase + separators,
        string.ascii_lowercase + " " * len(separators),
    )
    return F.array_remove(F.split(F.coalesce(normalized, F.lit("")), " "), "")


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[pa.Array]:
    """Split the array into consecutive slices of at most ``max_bytes``. A longer text gets its own slice."""
    return [
        texts[chunk] for chunk in slices(pc.binary_length(texts).to_numpy(), max_bytes)
    ]


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func``, which returns one value per text, to size-limited slices. Nulls are passed as empty strings."""

    @F.arrow_udf(return_type)
    def by_slice(texts: pa.Array) -> pa.Array:
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        return pa.concat_arrays(
            [func(chunk) for chunk in slice_texts(texts, max_bytes)]
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in each filter that uses its result.
    return by_slice.asNondeterministic()(text.cast("string"))


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = pc.fill_null(values.cast(pa.large_binary()), b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(
    data: np.ndarray | bytes, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Rebuild an array from the output of ``to_flat_bytes``. ``data_type`` must be large string or large binary."""
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def append_suffix(values: pa.Array, suffix: bytes) -> pa.Array:
    """Append ``suffix`` to each value."""
    return pc.binary_join_element_wise(
        values, pa.scalar(suffix, values.type), pa.scalar(b"", values.type)
    )


def is_any_of(data: np.ndarray, characters: str) -> np.ndarray:
    """Return a mask of the bytes that match any of the given ASCII characters."""
    return np.frombuffer(
        data.tobytes().translate(bytes(chr(byte) in characters for byte in range(256))),
        bool,
    )


class Words(NamedTuple):
    """Flattened words of a batch of texts. The words of text ``i`` are ``values[bounds[i] : bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)


def split_words(texts: pa.Array, pattern: str) -> Words:
    """Split texts into words using one of this module's word patterns."""
    is_word_byte = bytes(
        re.fullmatch(pattern, chr(byte)) is not None for byte in range(256)
    )
    data, offsets = to_flat_bytes(append_suffix(texts, b" "))
    raw = data.tobytes()
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(raw.translate(is_word_byte), bool), prepend=False)
    )
    starts, ends = boundaries[::2], boundaries[1::2]
    word_bytes = raw.translate(
        None, bytes(byte for byte in range(256) if not is_word_byte[byte])
    )
    values = from_flat_bytes(
        word_bytes, counts_to_offsets(ends - starts), pa.large_string()
    )
    return Words(values, np.searchsorted(starts, offsets))
