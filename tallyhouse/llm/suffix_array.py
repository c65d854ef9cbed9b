"""A word-level suffix array for one shard of documents."""

from collections.abc import Iterator
from functools import cached_property
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from tallyhouse.llm.arrays import counts_to_offsets, segment_ids, is_run_start
from tallyhouse.llm.text import Words

# Sentinel for out-of-vocabulary words and the end of a probe. Sorts before every token.
_ABSENT = -1


class Layout(NamedTuple):
    """Positions in concatenated texts, with one separator position after each text.

    ``text`` maps each position to its text index, and ``bounds`` holds the offsets of the texts.
    """

    text: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "Layout":
        """Build the position layout that a suffix array uses for these texts."""
        return cls(segment_ids(words.counts + 1), counts_to_offsets(words.counts + 1))

    def offsets(self, positions: np.ndarray) -> np.ndarray:
        """Return each position's word offset within its text."""
        return positions - self.bounds[self.text[positions]]


class Matches(NamedTuple):
    """Match ranges: the ``length`` words at each probe position in ``starts`` prefix suffixes ``order[low:high]``."""

    length: int
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """Suffix positions, sorted in ``order``. Each text ends with a unique sentinel, so matches never cross texts."""

    def __init__(self, words: Words):
        encoded = words.values.dictionary_encode()
        num_texts = len(words.counts)
        self._vocabulary = encoded.dictionary
        self._first_word = num_texts + 1
        tokens = encoded.indices.to_numpy().astype(np.int64) + self._first_word
        self._tokens = np.insert(tokens, words.bounds[1:], np.arange(1, num_texts + 1))
        self.order = _sort_by_doubling(self._tokens)

    def match(self, probes: Words, exhaustive_up_to: int) -> Iterator[Matches]:
        """Binary-search for every suffix of every probe, extending by one word at a time until no matches remain.

        Beyond ``exhaustive_up_to`` words, a suffix is pruned once all its occurrences are preceded by the same
        word as in the probe, since any further match is contained in a match of the previous suffix.
        This preserves all maximal matches and makes the step count linear in passage length rather than quadratic.
        """
        vocab_idx = pc.index_in(probes.values, self._vocabulary)
        tokens = pc.fill_null(pc.add(vocab_idx, self._first_word), _ABSENT).to_numpy()
        tokens = np.insert(tokens, probes.bounds[1:], _ABSENT)
        starts = np.arange(len(tokens))
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        for depth in count():
            low = self._first_from(tokens[starts + depth], depth, low, high)
            high = self._first_from(tokens[starts + depth] + 1, depth, low, high)
            active = np.flatnonzero(low < high)
            if depth >= exhaustive_up_to and len(active):
                active = active[
                    ~self._all_follow(
                        tokens[starts[active] - 1], low[active], high[active]
                    )
                ]
            if not len(active):
                return
            starts = starts[active]
            low = low[active]
            high = high[active]
            yield Matches(depth + 1, starts, low, high)

    @cached_property
    def _runs(self) -> np.ndarray:
        """Run ids that group consecutive suffixes in ``order`` with the same preceding token."""
        return np.cumsum(is_run_start(self._tokens[self.order - 1]))

    def _all_follow(
        self, token: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Check, for each range of ``order``, whether all its suffixes are preceded by ``token``."""
        return (self._runs[low] == self._runs[high - 1]) & (
            self._tokens[self.order[low] - 1] == token
        )

    def _first_from(
        self, target: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Find the lower bound in each range of ``order``: the first suffix with a token >= ``target`` at ``depth``."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_below = self._tokens[self.order[middle] + depth] < target[active]
            low[active[is_below]], high[active[~is_below]] = (
                middle[is_below] + 1,
                middle[~is_below],
            )
            active = active[low[active] < high[active]]
        return low


def _sort_by_doubling(tokens: np.ndarray) -> np.ndarray:
    """Sort suffixes by as many tokens as fit in one integer, then resolve ties by prefix doubling."""
    size = len(tokens)
    bits = int(tokens.max(initial=1)).bit_length()
    depth = 63 // bits
    padded = np.pad(tokens, (0, depth))
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys = keys << bits | padded[offset : offset + size]

    order = np.arange(size)
    tied = np.arange(size)
    rank = np.empty(size, np.int64)
    while len(tied):
        key_order = np.argsort(keys)
        suffixes = order[tied] = order[tied[key_order]]
        is_first = is_run_start(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(tied * is_first)
        still_tied = ~(is_first & np.append(is_first[1:], True))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * size + rank[suffixes + depth]
        depth = 2 * depth
    return order
