"""Bloom filter joins: find the few matching rows of a large table without shuffling the rest.

When there are too many keys to broadcast, a plain join shuffles the whole table. A Bloom filter of the
keys, stored as a table of 64-bit words, is always small enough to broadcast. It has no false negatives,
and its false positive rate grows as it fills. Only the candidate rows go on to the exact join.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import key_hash

# Maximum words (rows) per filter; must be a power of two. The false positive rate is about 1% at ten million keys.
BLOOM_FILTER_WORDS = 1 << 21

_WORD = f"_key_hash & {BLOOM_FILTER_WORDS - 1}"
_BIT_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(_key_hash, {offset}) & 63))"
    for offset in (40, 46, 52)
)


class BloomFilterSplit(NamedTuple):
    """Rows split by a Bloom filter into definite non-matches (``passed``) and possible matches (``caught``)."""

    passed: DataFrame
    caught: DataFrame


def build_bloom_filter(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter of the keys in ``rows``. Null is a valid key."""
    return _aggregate_bitset_words(rows.selectExpr(f"{key_hash(keys)} AS _key_hash"))


def build_duplicate_key_bloom_filter(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter of the duplicate keys in ``rows``. Only key hashes are shuffled."""
    return _aggregate_bitset_words(
        rows.groupBy(F.expr(f"{key_hash(keys)} AS _key_hash"))
        .count()
        .where("count > 1")
    )


def split_by_bloom_filter(
    rows: DataFrame, bloom_filter: DataFrame, keys: Sequence[str]
) -> BloomFilterSplit:
    """Split rows by Bloom filter membership without a shuffle. Key types must match those used to build the filter."""
    hashed = rows.selectExpr("*", f"{key_hash(keys)} AS _key_hash")
    probed = hashed.join(
        F.broadcast(bloom_filter), F.expr(f"({_WORD}) = _word"), "left"
    )
    might_match = F.expr(f"(~coalesce(_bits, 0L) & ({_BIT_MASK_EXPR})) = 0")
    return BloomFilterSplit(
        *(
            probed.where(condition).drop("_key_hash", "_word", "_bits")
            for condition in (~might_match, might_match)
        )
    )


def bloom_semi_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the same rows as ``null_safe_semi_join``, optimized for when only a small fraction match."""
    return _join_with_bloom_prefilter(rows, other, keys, "inner").caught.drop(
        "_is_listed"
    )


def bloom_anti_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> BloomFilterSplit:
    """Return the same rows as ``null_safe_anti_join``, in two parts. The ``passed`` rows are not shuffled."""
    non_matches, candidates = _join_with_bloom_prefilter(rows, other, keys, "left")
    return BloomFilterSplit(
        non_matches, candidates.where("_is_listed IS NULL").drop("_is_listed")
    )


def _aggregate_bitset_words(hashes: DataFrame) -> DataFrame:
    return hashes.groupBy(F.expr(f"{_WORD} AS _word")).agg(
        F.expr(f"bit_or({_BIT_MASK_EXPR}) AS _bits")
    )


def _join_with_bloom_prefilter(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> BloomFilterSplit:
    """Prefilter ``rows`` with a Bloom filter, then join the candidates to the distinct keys of ``other``.

    Avoids a semi- or anti-join, which Spark would push down below the filter. The keys are never
    broadcast: IDs compress so well that file size is a poor estimate of their row count.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    other_keys = other.select(
        *(
            F.col(key).cast(rows.schema[key].dataType).alias(alias)
            for key, alias in key_aliases.items()
        )
    )
    non_matches, candidates = split_by_bloom_filter(
        rows, build_bloom_filter(other_keys, other_keys.columns), keys
    )
    distinct_keys = (
        other_keys.distinct().withColumn("_is_listed", F.lit(True)).hint("merge")
    )
    keys_match = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return BloomFilterSplit(
        non_matches,
        candidates.join(distinct_keys, keys_match, how).drop(*other_keys.columns),
    )
