"""Exact substring deduplication: remove every long substring that occurs earlier in the corpus.

A corpus-wide suffix array is too large for one task, and shuffling every suffix would move each byte a
hundred times. Instead, suffixes are bucketed by an anchor that equal substrings must share and are
shuffled as pieces of text (see ``anchored_pieces``):

1. Count the anchors. A piece with a unique anchor cannot contain a repeat and is not shuffled.
2. Repartition the remaining pieces by anchor. Pieces are deduplicated map-side where possible, and those
   with a hot anchor are exploded into individual windows, partitioned by their own hash to avoid skew.
3. Sort the suffixes in each bucket (see ``suffix_sort``); a suffix equal to its predecessor is a repeat.
4. Remove the repeated spans from their documents.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.anchored_pieces import (
    PIECE_SCHEMA,
    PieceBatch,
    find_pieces,
    pieces_to_batch,
    find_repeated_windows,
    explode_windows,
    split_duplicates,
)
from tallyhouse.llm.arrays import counts_to_offsets, merge_spans, run_lengths
from tallyhouse.llm.text import to_flat_bytes, from_flat_bytes
from tallyhouse.storage.scratch import materialize

# Maximum number of hot anchors to split, which caps their broadcast at 8 MB. Any other anchor holds
# less than a millionth of the pieces and is sorted as one bucket, with the same result.
MAX_HOT_ANCHORS = 1_000_000

_PIECE_BATCH_SIZE = 2**12
_SPANS_TYPE = "array<struct<start: long, end: long>>"


def find_repeated_spans(
    docs: DataFrame, length: int = 100, hot_threshold: int = 20_000
) -> DataFrame:
    """Return possibly overlapping byte ranges (``doc_id``, ``start``, ``end``) that cover all repeats.

    Anchors with at least ``hot_threshold`` occurrences are split across tasks. The threshold limits how
    many suffixes a task sorts at once and does not affect which bytes are covered.
    """
    if length < 1 or hot_threshold < 2:
        raise ValueError("length must be at least 1 and crowded_from at least 2")
    normalized_docs = _normalize_docs(docs)
    anchor_stats = _classify_anchors(normalized_docs, length, hot_threshold)
    hot_anchors = (
        anchor_stats.selectExpr("inline(crowded)")
        .orderBy(F.desc("pieces"), "anchor")
        .limit(MAX_HOT_ANCHORS)
    )
    extract_pieces = partial(
        _extract_pieces, length, hot_anchors.toArrow()["anchor"].to_numpy()
    )

    # The anchor stats cannot distinguish rows with the same id, so none of their pieces are pruned.
    duplicate_ids = normalized_docs.groupBy("doc_id").count().where("count > 1")
    singletons = anchor_stats.select("doc_id", "lone").join(
        duplicate_ids, "doc_id", "left_anti"
    )
    pieces = (
        _deduplicate_by_id(normalized_docs)
        .join(singletons, "doc_id", "left")
        .mapInArrow(extract_pieces, PIECE_SCHEMA)
    )
    buckets = pieces.repartition("anchor").sortWithinPartitions("anchor")
    return buckets.mapInArrow(
        partial(_find_repeats, length), "doc_id long, start long, end long"
    )


def remove_repeats(
    docs: DataFrame, length: int = 100, hot_threshold: int = 20_000
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``length``-byte substring that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by start offset. They may overlap, are matched against
    the original input, and never cross document boundaries. Returns one row per document with
    ``doc_id``, ``n_bytes``, ``removed`` (sorted, maximal half-open byte ranges) and ``kept``, which is
    binary because a range may split a multi-byte character.

    Null text is treated as empty, texts shorter than ``length`` are unchanged, and very long texts are
    processed in full. Rows with a null id are dropped, and rows with the same id are deduplicated to the
    lexicographically greatest text. Other columns are ignored, and empty input gives an empty result.
    """
    spans = find_repeated_spans(docs, length, hot_threshold)
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    remove_udf = F.arrow_udf(
        _remove_spans, f"removed {_SPANS_TYPE}, kept binary"
    ).asNondeterministic()
    return (
        _deduplicate_by_id(_normalize_docs(docs))
        .join(spans_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            F.octet_length("text").cast("long").alias("n_bytes"),
            remove_udf("text", "spans").alias("cut"),
        )
        .select("doc_id", "n_bytes", "cut.*")
    )


def _normalize_docs(docs: DataFrame) -> DataFrame:
    return docs.where("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per document, partitioned by id. Both joins in the plan reuse this shuffle."""
    return docs.groupBy("doc_id").agg(F.max("text").alias("text"))


def _classify_anchors(docs: DataFrame, length: int, hot_threshold: int) -> DataFrame:
    """Count anchors and collect the unique and hot ones by document.

    ``lone`` holds the indices of the document's pieces that have a unique anchor, and ``crowded`` holds
    the hot anchors that first occur in the document.
    """
    anchors = docs.mapInArrow(
        partial(_list_anchors, length), "anchor long, doc_id long, number int"
    )
    anchor_counts = anchors.groupBy("anchor").agg(
        F.count("*").alias("pieces"),
        F.min("doc_id").alias("doc_id"),
        F.min("number").alias("number"),
    )
    is_singleton = F.col("pieces") == 1
    is_hot = F.col("pieces") >= hot_threshold
    classified = anchor_counts.where(is_singleton | is_hot).select(
        "doc_id",
        F.when(is_singleton, F.col("number")).alias("lone"),
        F.when(is_hot, F.struct("anchor", "pieces")).alias("crowded"),
    )
    # Each task holds only a few anchors per document, so map-side aggregation would not help.
    by_document = classified.repartition("doc_id").groupBy("doc_id")
    return materialize(
        by_document.agg(
            *(F.collect_list(name).alias(name) for name in ("lone", "crowded"))
        ),
        "anchors",
    )


def _list_anchors(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pieces = find_pieces(*to_flat_bytes(batch["text"]), length)
        doc_ids = batch["doc_id"].take(pieces.text)
        yield pa.record_batch(
            {
                "anchor": pieces.anchor,
                "doc_id": doc_ids,
                "number": pieces.number.astype(np.int32),
            }
        )


def _extract_pieces(
    length: int, crowded: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = to_flat_bytes(batch["text"])
        pieces, singletons = find_pieces(data, offsets, length), batch["lone"]
        piece_offsets = np.searchsorted(pieces.text, np.arange(batch.num_rows))
        singleton_idx = (
            piece_offsets[singletons.value_parent_indices().to_numpy()]
            + singletons.flatten().to_numpy()
        )
        candidate_idx = np.delete(np.arange(len(pieces.text)), singleton_idx)
        candidate_idx = candidate_idx[np.argsort(pieces.anchor[candidate_idx])]
        duplicate_spans = []
        for start in range(0, len(candidate_idx), _PIECE_BATCH_SIZE):
            chunk = PieceBatch(
                *(
                    values[candidate_idx[start : start + _PIECE_BATCH_SIZE]]
                    for values in pieces
                )
            )
            distinct, duplicate_pieces = split_duplicates(
                pieces_to_batch(chunk, batch["doc_id"].to_numpy(), data, offsets)
            )
            is_hot = np.isin(distinct["anchor"].to_numpy(), crowded)
            windows, duplicate_windows = split_duplicates(
                explode_windows(distinct.filter(is_hot), length)
            )
            duplicate_spans += [
                _pieces_to_spans(duplicate_pieces),
                _pieces_to_spans(duplicate_windows),
            ]
            yield from (distinct.filter(~is_hot), windows)
        if duplicate_spans:
            yield _spans_to_pieces(_pieces_to_spans(pa.concat_batches(duplicate_spans)))


def _spans_to_pieces(spans: pa.RecordBatch) -> pa.RecordBatch:
    """Encode known repeats as pass-through pieces with null bytes. The synthetic anchor only balances partitions."""
    anchor = spans["doc_id"].to_numpy() + spans["start"].to_numpy()
    columns = [
        anchor,
        *spans.columns,
        np.zeros_like(anchor),
        pa.nulls(len(anchor), pa.binary()),
    ]
    return pa.record_batch(
        columns, names=["anchor", *spans.column_names, "lead", "bytes"]
    )


def _find_repeats(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def find_spans(pieces: pa.RecordBatch) -> pa.RecordBatch:
        doc_ids, starts = find_repeated_windows(pieces, length)
        return _build_span_batch(doc_ids, starts, starts + length)

    # Buffer the last anchor's distinct pieces, since its bucket may continue in the next batch.
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        yield _pieces_to_spans(batch.filter(batch["bytes"].is_null()))
        distinct, duplicates = split_duplicates(
            pa.concat_batches([*pending, batch.drop_null()])
        )
        last_bucket_start = int(run_lengths(distinct["anchor"].to_numpy())[:-1].sum())
        pending = [distinct[last_bucket_start:]]
        yield from (
            _pieces_to_spans(duplicates),
            find_spans(distinct[:last_bucket_start]),
        )
    yield from map(find_spans, pending)


def _pieces_to_spans(pieces: pa.RecordBatch) -> pa.RecordBatch:
    return _build_span_batch(
        *(pieces[name].to_numpy() for name in ("doc_id", "start", "end"))
    )


def _build_span_batch(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        list(merge_spans(doc_ids, starts, ends)), names=["doc_id", "start", "end"]
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = to_flat_bytes(texts)
    starts, ends = (spans.flatten().field(name).to_numpy() for name in ("start", "end"))
    text_idx, starts, ends = merge_spans(
        spans.value_parent_indices().to_numpy(), starts, ends
    )
    span_offsets = np.searchsorted(text_idx, np.arange(len(offsets)))
    removed = pa.ListArray.from_arrays(
        span_offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    )

    boundaries = (np.stack([starts, ends], axis=1) + offsets[text_idx, None]).ravel()
    keep_mask = np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 0,
        np.diff(boundaries, prepend=0, append=len(data)),
    )
    kept_bytes = from_flat_bytes(
        data[keep_mask],
        offsets - counts_to_offsets(ends - starts)[span_offsets],
        pa.large_binary(),
    )
    return pa.StructArray.from_arrays(
        [removed, kept_bytes.cast(pa.binary())], ["removed", "kept"]
    )
