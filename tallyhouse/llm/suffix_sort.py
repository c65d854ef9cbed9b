"""Suffix sorting with hash-based comparisons.

Prefix hashes test substring equality in constant time, so a binary search finds the longest common
prefix (LCP) of two suffixes, and therefore their order, in logarithmic time. A merge sort runs these
comparisons in vectorized batches. The result is then verified against the raw bytes.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.arrays import counts_to_offsets, concat_ranges, slices

# Must be odd to be invertible modulo 2**64.
DEFAULT_BASE = 0x9E3779B97F4A7C15
# Comparison batch sizes, in suffix pairs and in bytes, chosen to fit in the CPU cache.
_PAIRS_AT_ONCE, _BYTES_AT_ONCE = 2**12, 2**18

# Takes two arrays of positions and one of limits; returns each pair's LCP length in bytes, capped at its limit.
CommonPrefixFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class PrefixHashes:
    """Polynomial hashes, modulo 2**64, of every prefix of a byte array."""

    def __init__(self, data: np.ndarray, base: int = DEFAULT_BASE):
        self._sums = np.cumprod(np.broadcast_to(np.uint64(base), len(data) + 1))
        self._sums[1:] *= data
        np.cumsum(self._sums, out=self._sums)
        self._unshift = np.cumprod(
            np.broadcast_to(np.uint64(pow(base, -1, 2**64)), len(data) + 1)
        )

    def of_substrings(self, length: int) -> np.ndarray:
        """Return the rolling hash of every full window of ``length`` bytes."""
        return (self._sums[length:] - self._sums[:-length]) * self._unshift[:-length]

    def extension(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Compute LCP lengths by binary search. A hash collision can make a result too long, but never too short."""
        lcp = np.empty_like(limit)
        for start in range(0, len(limit), _PAIRS_AT_ONCE):
            batch = slice(start, start + _PAIRS_AT_ONCE)
            lcp[batch] = self._bisect(left[batch], right[batch], limit[batch])
        return lcp

    def _bisect(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        sums, lcp = self._sums, np.zeros_like(limit)
        left_sum = sums[left]
        left_inv = self._unshift[left]
        right_sum = sums[right]
        right_inv = self._unshift[right]
        for bit in reversed(range(int(limit.max()).bit_length())):
            candidate = np.minimum(lcp + (1 << bit), limit)
            equal = (sums[left + candidate] - left_sum) * left_inv == (
                sums[right + candidate] - right_sum
            ) * right_inv
            lcp = np.maximum(lcp, candidate * equal)
        return lcp


def exact_extension(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, limit: np.ndarray
) -> np.ndarray:
    """Compute LCP lengths by direct byte comparison."""
    width = int(limit.max(initial=0)) + 1
    suffixes = sliding_window_view(np.pad(data, (0, width)), width)
    lcp = np.empty_like(limit)
    for batch in slices(np.full(len(limit), width), _BYTES_AT_ONCE):
        mismatches = suffixes[left[batch]] != suffixes[right[batch]]
        mismatches[:, -1] = True
        lcp[batch] = mismatches.argmax(axis=1)
    return np.minimum(lcp, limit)


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    bucket_sizes: np.ndarray,
    base: int = DEFAULT_BASE,
) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort the suffixes at ``starts``, truncated to ``lengths``, within consecutive buckets.

    Returns the sort order and a mask marking each sorted suffix that equals its predecessor in the
    bucket. Falls back to exact byte comparison if a hash collision produces an incorrect order.
    """
    compare_exact = partial(
        _compare, data, starts, lengths, partial(exact_extension, data)
    )
    compare_hashed = partial(
        _compare, data, starts, lengths, PrefixHashes(data, base).extension
    )
    successors = concat_ranges(
        counts_to_offsets(bucket_sizes)[:-1] + 1, bucket_sizes - 1
    )
    for compare in (compare_hashed, compare_exact):
        order = _merge_sort(bucket_sizes, compare)
        signs = compare_exact(order[successors - 1], order[successors])
        if np.all(
            np.where(signs == 0, order[successors - 1] < order[successors], signs < 0)
        ):
            break
    is_repeat = np.zeros(len(order), bool)
    is_repeat[successors] = signs == 0
    return order, is_repeat


def _compare(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    extension: CommonPrefixFn,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Compare suffix pairs, returning negative if left < right, zero if equal and positive if left > right."""
    left_start = starts[left]
    right_start = starts[right]
    left_length = lengths[left]
    right_length = lengths[right]
    limit = np.minimum(left_length, right_length)
    lcp = extension(left_start, right_start, limit)
    next_left, next_right = (
        data.take(start + lcp, mode="clip") for start in (left_start, right_start)
    )
    return np.where(
        lcp < limit, next_left.astype(np.int16) - next_right, left_length - right_length
    )


def _merge_sort(
    bucket_sizes: np.ndarray, compare: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Merge-sort all buckets at once, bottom-up. Each right-run item is placed by binary search in the left run."""
    offsets = counts_to_offsets(bucket_sizes)
    order, width = np.arange(offsets[-1]), 1
    while width < bucket_sizes.max(initial=0):
        merge_counts = (bucket_sizes + width - 1) // (2 * width)
        middle = np.repeat(offsets[:-1], merge_counts) + width * (
            2 * concat_ranges(0, merge_counts) + 1
        )
        sizes = np.minimum(np.repeat(offsets[1:], merge_counts) - middle, width)
        needs_merge = compare(order[middle], order[middle - 1]) < 0
        middle = middle[needs_merge]
        sizes = sizes[needs_merge]

        right = concat_ranges(middle, sizes)
        left_end = np.repeat(middle, sizes)
        low = left_end - width
        high = left_end - (right == left_end)
        while len(active := np.flatnonzero(low < high)):
            probe = (low[active] + high[active]) // 2
            is_less = compare(order[right[active]], order[probe]) < 0
            high[active[is_less]], low[active[~is_less]] = (
                probe[is_less],
                probe[~is_less] + 1,
            )

        positions = concat_ranges(middle - width, sizes + width)
        is_free = np.ones(len(order), bool)
        # Destination indices must be unique even if the comparisons were inconsistent.
        destinations = np.maximum.accumulate(low) + right - left_end
        is_free[destinations] = False
        left = concat_ranges(middle - width, np.full_like(middle, width))
        order[destinations], order[positions[is_free[positions]]] = (
            order[right],
            order[left],
        )
        width *= 2
    return order
