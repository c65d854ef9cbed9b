"""Minimizer-based text partitioning for finding duplicate substrings.

A *window* is the first ``window_size`` bytes of a suffix. Its *anchor* (minimizer) is the quarter-length
substring with the smallest hash, so equal windows always have the same anchor at the same offset. A *piece*
is a run of windows that share one occurrence of an anchor. Each window belongs to exactly one piece.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import segment_ids, concat_ranges, run_lengths, is_run_start
from tallyhouse.llm.suffix_sort import PrefixHashes, sort_suffixes
from tallyhouse.llm.text import to_flat_bytes

# One row per piece, covering the byte range [start, end). ``lead`` is the anchor's offset within the piece.
PIECE_SCHEMA = "anchor long, doc_id long, start long, end long, lead long, bytes binary"

# Number of windows scanned for anchors at a time, sized so that the arrays fit in the CPU cache.
_CHUNK_SIZE = 16_000


class PieceBatch(NamedTuple):
    """A batch of pieces in text order. ``number`` is each piece's index within its ``text``."""

    anchor: np.ndarray
    text: np.ndarray
    number: np.ndarray
    start: np.ndarray
    end: np.ndarray
    lead: np.ndarray


def find_pieces(data: np.ndarray, offsets: np.ndarray, window_size: int) -> PieceBatch:
    """Split concatenated texts into pieces. Each text's pieces are independent of the other texts."""
    chunks = [np.zeros((3, 0), np.int64)]
    for chunk_start in range(0, len(data) - window_size + 1, _CHUNK_SIZE):
        window_pos, anchor_pos, anchor = _find_anchor_changes(
            data[chunk_start : chunk_start + _CHUNK_SIZE + window_size - 1], window_size
        )
        chunks.append(
            np.stack([window_pos + chunk_start, anchor_pos + chunk_start, anchor])
        )
    changes = np.hstack(chunks)
    window_pos, anchor_pos, anchor = changes[:, is_run_start(changes[1])]

    text_idx = np.searchsorted(offsets, anchor_pos, "right") - 1
    start = np.maximum(window_pos, offsets[text_idx])
    end = np.minimum(
        window_pos + np.diff(window_pos, append=len(data)) + window_size - 1,
        offsets[text_idx + 1],
    )
    has_full_window = end - start >= window_size
    anchor, text_idx, start, end, anchor_pos = (
        values[has_full_window] for values in (anchor, text_idx, start, end, anchor_pos)
    )
    return PieceBatch(
        anchor,
        text_idx,
        concat_ranges(0, run_lengths(text_idx)),
        start - offsets[text_idx],
        end - offsets[text_idx],
        anchor_pos - start,
    )


def pieces_to_batch(
    pieces: PieceBatch, doc_ids: np.ndarray, data: np.ndarray, base_offsets: np.ndarray
) -> pa.RecordBatch:
    """Convert pieces to a record batch, given each text's document ID and base offset in ``data``."""
    view = memoryview(data)
    base = base_offsets[pieces.text]
    byte_ranges = zip((base + pieces.start).tolist(), (base + pieces.end).tolist())
    content = pa.array(
        [view[start:end].tobytes() for start, end in byte_ranges], pa.binary()
    )
    columns = [
        pieces.anchor,
        doc_ids[pieces.text],
        pieces.start,
        pieces.end,
        pieces.lead,
        content,
    ]
    return pa.record_batch(
        columns, names=["anchor", "doc_id", "start", "end", "lead", "bytes"]
    )


def explode_windows(batch: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    """Explode pieces into one piece per window, using the whole window as its anchor."""
    data, offsets = to_flat_bytes(batch["bytes"])
    piece_idx, window_pos = _enumerate_windows(offsets, window_size)
    piece_starts = batch["start"].to_numpy()
    anchor = (
        PrefixHashes(data)
        .of_substrings(window_size)[offsets[piece_idx] + window_pos]
        .view(np.int64)
    )
    start = piece_starts[piece_idx] + window_pos
    windows = PieceBatch(
        anchor, piece_idx, window_pos, start, start + window_size, np.zeros_like(start)
    )
    return pieces_to_batch(
        windows, batch["doc_id"].to_numpy(), data, offsets[:-1] - piece_starts
    )


def split_duplicates(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split pieces into first occurrences and duplicates, both sorted by anchor, document and start."""
    batch = batch.sort_by(
        [("anchor", "ascending"), ("doc_id", "ascending"), ("start", "ascending")]
    )
    data, offsets = to_flat_bytes(batch["bytes"])
    order, is_duplicate = sort_suffixes(
        data, offsets[:-1], np.diff(offsets), run_lengths(batch["anchor"].to_numpy())
    )
    return batch.take(np.sort(order[~is_duplicate])), batch.take(
        np.sort(order[is_duplicate])
    )


def find_repeated_windows(
    batch: pa.RecordBatch, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document ID and start of each window that repeats an earlier one. Expects ``split_duplicates`` order."""
    anchor_counts = run_lengths(batch["anchor"].to_numpy())
    batch = batch.filter(np.repeat(anchor_counts > 1, anchor_counts))
    data, offsets = to_flat_bytes(batch["bytes"])
    piece_idx, window_pos = _enumerate_windows(offsets, window_size)
    bucket = (
        segment_ids(anchor_counts[anchor_counts > 1]) * window_size
        + batch["lead"].to_numpy()
    )[piece_idx] - window_pos
    bucket_order = np.argsort(bucket, kind="stable")
    piece_idx = piece_idx[bucket_order]
    window_pos = window_pos[bucket_order]
    bucket_sizes = run_lengths(bucket[bucket_order])
    order, is_duplicate = sort_suffixes(
        data,
        offsets[piece_idx] + window_pos,
        np.full_like(piece_idx, window_size),
        bucket_sizes,
    )
    piece_idx = piece_idx[order[is_duplicate]]
    window_pos = window_pos[order[is_duplicate]]
    return (
        batch["doc_id"].to_numpy()[piece_idx],
        batch["start"].to_numpy()[piece_idx] + window_pos,
    )


def _enumerate_windows(
    offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    window_counts = np.diff(offsets) - window_size + 1
    return segment_ids(window_counts), concat_ranges(0, window_counts)


def _find_anchor_changes(
    data: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window positions where the anchor changes, with each new anchor's position and hash."""
    anchor_length = -(-window_size // 4)
    hashes = PrefixHashes(data).of_substrings(anchor_length)
    # Pack the position into the low 32 bits, so ties go to the leftmost hash and the minimum includes its position.
    minimizers = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
        len(hashes), dtype=np.uint64
    )
    span = 1
    num_candidates = window_size - anchor_length + 1
    while span < num_candidates:
        step = min(span, num_candidates - span)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span = span + step
    window_pos = np.flatnonzero(is_run_start(minimizers))
    anchor_pos = minimizers[window_pos].astype(np.uint32).astype(np.int64)
    return window_pos, anchor_pos, hashes[anchor_pos].view(np.int64)
