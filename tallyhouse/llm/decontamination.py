"""Benchmark decontamination: find verbatim benchmark passages in training text using suffix arrays.

Each task splits its documents into shards of a few megabytes, builds a word-level suffix array per shard,
and searches it for every suffix of every benchmark item. The corpus is never shuffled.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import concat_ranges, slices
from tallyhouse.llm.frames import unique_column_name
from tallyhouse.llm.suffix_array import Layout, SuffixArray
from tallyhouse.llm.text import ALPHANUMERIC_WORD, Words, map_texts, split_words
from tallyhouse.storage.scratch import materialize

# Approximate size of the benchmark block sent to tasks in one pass. Larger benchmarks take multiple passes.
BENCHMARK_BLOCK_BYTES = 2**24

_OCCURRENCE_BATCH_SIZE = 2**20


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Add columns describing the overlap between each document's ``text`` and ``benchmark`` (``item_id``, ``text``).

    Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased. A match is
    ``window`` or more consecutive words of an item, or the whole of a shorter item. Added columns:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by any match;
    - ``item_ids``: the sorted, distinct IDs of the matched items;
    - ``matches``: the sorted maximal matches, with ``start`` and ``length`` in document words, ``item_id``
      and ``item_start``. Ties go to the smallest item ID and start. A match contained in another is
      listed only if the two items were in different blocks.

    Null and empty texts have no words and match nothing; long texts are not truncated. Items with a null
    ID count towards ``n_hit`` but are omitted from ``item_ids``, and duplicate items count once. Each row,
    including duplicates, is evaluated on its text alone. An empty corpus gives an empty result, and an
    empty benchmark gives no matches. Existing columns with the same names are overwritten.
    """
    results_df, results_col = _search_benchmark(docs, benchmark, window, block_bytes)
    matches = F.sort_array(F.flatten(F.col(results_col)["matches"]))
    new_columns = {
        "n_words": F.col(results_col)[0]["n_words"],
        "n_hit": _count_covered_words(matches),
        "item_ids": F.sort_array(
            F.array_distinct(F.array_compact(F.flatten(F.col(results_col)["item_ids"])))
        ),
        "matches": matches,
    }
    return results_df.withColumns(new_columns).drop(results_col)


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Drop rows in which ``with_benchmark_matches`` finds a match, leaving the rest unchanged."""
    results_df, results_col = _search_benchmark(docs, benchmark, window, block_bytes)
    return results_df.where(F.size(F.flatten(F.col(results_col)["matches"])) == 0).drop(
        results_col
    )


def _search_benchmark(
    docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> tuple[DataFrame, str]:
    """Add an array column with one search result per benchmark block. Return the DataFrame and the column name."""
    if window < 1:
        raise ValueError("window must be at least 1")
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    results_col = unique_column_name(docs, "found")
    match_type = (
        f"struct<start: long, length: long, item_id: {id_type}, item_start: long>"
    )
    result_type = f"struct<n_words: long, item_ids: array<{id_type}>, matches: array<{match_type}>>"
    docs = docs.withColumn(results_col, F.array().cast(f"array<{result_type}>"))
    for block_idx, block in enumerate(_blocks(benchmark, block_bytes)):
        if block_idx:
            # Truncate the lineage so that a task does not hold all blocks at once.
            docs = materialize(docs, "decontamination")
        item_ids = block["item_id"].combine_chunks()
        items = _split_lowercase_words(block["text"].combine_chunks())
        block_result = map_texts(
            F.col("text"), partial(_search_shard, item_ids, items, window), result_type
        )
        docs = docs.withColumn(results_col, F.array_append(results_col, block_result))
    return docs, results_col


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    items = benchmark.select("item_id", F.col("text").cast("string")).where(
        "text != ''"
    )
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    for block_idx in range(num_blocks):
        block = items.where(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_idx
        ).distinct()
        yield block.toArrow().sort_by([("item_id", "ascending"), ("text", "ascending")])


def _count_covered_words(matches: Column) -> Column:
    def merge_match(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["start"] + match["length"])
        word_count = acc["words"] + end - F.greatest(acc["end"], match["start"])
        return F.struct(word_count.alias("words"), end.alias("end"))

    return F.aggregate(
        matches, F.expr("named_struct('words', 0L, 'end', 0L)"), merge_match
    )["words"]


def _split_lowercase_words(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), ALPHANUMERIC_WORD)


def _search_shard(
    item_ids: pa.Array, items: Words, window: int, texts: pa.Array
) -> pa.Array:
    words = _split_lowercase_words(texts)
    suffix_array = SuffixArray(words)
    doc_layout = Layout.of(words)
    item_layout = Layout.of(items)
    min_lengths = np.minimum(items.counts, window)[item_layout.text]

    # For each document position, track the length of the longest match starting there and its position in the items.
    match_lengths = np.zeros_like(suffix_array.order)
    item_positions = np.zeros_like(suffix_array.order)
    window_ranges = [np.zeros((3, 0), np.int64)]
    for length, starts, low, high in suffix_array.match(items, window):
        window_ranges.append(
            np.stack([item_layout.text[starts], low, high])[
                :, min_lengths[starts] == length
            ]
        )
        valid_idx = np.flatnonzero(min_lengths[starts] <= length)
        first_idx = valid_idx[np.unique(low[valid_idx], return_index=True)[1]]
        positions = suffix_array.order[
            concat_ranges(low[first_idx], high[first_idx] - low[first_idx])
        ]
        match_lengths[positions], item_positions[positions] = length, np.repeat(
            starts[first_idx], high[first_idx] - low[first_idx]
        )

    positions = np.flatnonzero(match_lengths)
    positions = positions[
        np.diff(np.maximum.accumulate(positions + match_lengths[positions]), prepend=0)
        > 0
    ]
    item_starts = item_positions[positions]
    matches = pa.StructArray.from_arrays(
        [
            doc_layout.offsets(positions),
            match_lengths[positions],
            item_ids.take(item_layout.text[item_starts]),
            item_layout.offsets(item_starts),
        ],
        ["start", "length", "item_id", "item_start"],
    )
    matched_docs, matched_items = _get_document_item_pairs(
        np.hstack(window_ranges), doc_layout.text[suffix_array.order], len(item_ids)
    )

    def group_by_document(doc_idx: np.ndarray, values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.searchsorted(doc_idx, np.arange(len(texts) + 1)), values
        )

    columns = [
        words.counts,
        group_by_document(matched_docs, item_ids.take(matched_items)),
        group_by_document(doc_layout.text[positions], matches),
    ]
    return pa.StructArray.from_arrays(columns, ["n_words", "item_ids", "matches"])


def _get_document_item_pairs(
    window_ranges: np.ndarray, suffix_docs: np.ndarray, num_items: int
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each window's item index and suffix range into sorted, distinct (document, item) index pairs."""
    item_idx, low, high = np.unique(window_ranges, axis=1)
    pairs = np.zeros(0, np.int64)
    occurrences = high - low
    for batch in slices(occurrences, _OCCURRENCE_BATCH_SIZE):
        doc_idx = suffix_docs[concat_ranges(low[batch], occurrences[batch])]
        pairs = np.union1d(
            pairs, doc_idx * num_items + np.repeat(item_idx[batch], occurrences[batch])
        )
    return np.divmod(pairs, num_items)
