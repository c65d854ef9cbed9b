"""Brute-force reference implementations of the operators in plain Python."""

import re
from collections import defaultdict
from os.path import commonprefix

import numpy as np
import xxhash


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def tokenize_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def tokenize_alphanumeric(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def remove_duplicate_substrings(
    texts: dict[int, str | None], min_length: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return the removed byte ranges and the remaining bytes for each document."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            window = data[start : start + min_length]
            if window in seen:
                removal_mask[start : start + min_length] = b"x" * min_length
            seen.add(window)
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        result[doc_id] = [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ], remaining_bytes
    return result


def compute_contamination(
    texts: list[str | None], items: list[tuple], ngram_size: int
) -> list[tuple[int, int, list]]:
    """Return the word count, contaminated word count and matching benchmark item ids for each text."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_alphanumeric(text)
        for start in range(max(1, len(words) - ngram_size + 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + ngram_size])].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    result = []
    for text in texts:
        words = tokenize_alphanumeric(text)
        matched_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ids
        result.append(
            (len(words), len(matched_positions), sorted(matched_ids - {None}))
        )
    return result


def find_longest_matches(
    text: str | None, items: list[tuple], ngram_size: int
) -> list[tuple[int, int, int, int]]:
    """Return (start, length, item id, item offset) for each longest match not contained in an earlier one."""
    words = tokenize_alphanumeric(text)
    matches = []
    last_end = 0
    tokenized_items = [
        (item_id, tokenize_alphanumeric(item_text))
        for item_id, item_text in sorted(items)
    ]
    for start in range(len(words)):
        candidates = [
            (length, item_id, offset)
            for item_id, item_words in tokenized_items
            for offset in range(len(item_words))
            if (length := len(commonprefix([words[start:], item_words[offset:]])))
            >= min(ngram_size, len(item_words))
        ]
        if (
            candidates
            and start + (longest := max(candidates, key=lambda match: match[0]))[0]
            > last_end
        ):
            matches.append((start, *longest))
            last_end = start + longest[0]
    return matches


def simhash(text: str | None, shingle_size: int = 4) -> int:
    words = tokenize_whitespace(text)
    starts = range(max(1, len(words) - shingle_size + 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(
            " ".join(words[start : start + shingle_size]).encode(), 42
        )
        for start in starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}


def hamming_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    ids = list(fingerprints)
    values = np.array([value % 2**64 for value in fingerprints.values()], np.uint64)
    neighbor_pairs = np.argwhere(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    )
    return components(ids, ((ids[i], ids[j]) for i, j in neighbor_pairs))


def find_nearest_ids(
    ids: np.ndarray, vectors: np.ndarray, query_index: int, k: int
) -> list[int]:
    """Return the ids of the ``k`` nearest neighbors, by dot product, of the vector at ``query_index``."""
    scores = (vectors.astype(np.float64) * vectors[query_index].astype(np.float64)).sum(
        axis=1
    )
    return [int(ids[row]) for row in np.lexsort((ids, -scores)) if row != query_index][
        :k
    ]


def mix_targets(
    sizes: dict, weights: dict, budget_fraction: float, max_epochs: int
) -> dict:
    capped_targets = {}
    while uncapped_sources := [
        source for source in sizes if source not in capped_targets
    ]:
        remaining_budget = budget_fraction * sum(sizes.values()) - sum(
            capped_targets.values()
        )
        total_weight = sum(weights[source] for source in uncapped_sources)
        allocations = {
            source: remaining_budget * weights[source] / total_weight
            for source in uncapped_sources
        }
        sources_over_cap = [
            source
            for source in uncapped_sources
            if allocations[source] > max_epochs * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | allocations
        capped_targets |= {
            source: max_epochs * sizes[source] for source in sources_over_cap
        }
    return capped_targets


def find_phrase_occurrences(
    text: str | None, phrases: dict[str, str]
) -> list[tuple[int, str]]:
    """Return the word offset and label of every phrase occurrence, sorted by offset."""
    words = tokenize_alphanumeric(text)
    return sorted(
        (start, label)
        for phrase, label in (
            (phrase.split(), label) for phrase, label in phrases.items()
        )
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    )
