"""Resample a corpus's sources to target weights, using hash thresholds instead of a sort.

Each document gets a deterministic sampling hash. A source is repeated for as many full epochs as fit
its target, and documents whose hash is below a threshold get one extra copy. The threshold comes from
a histogram of sizes by hash, in which only the boundary bucket is refined further. Because the hashes
are stable, the sample for a smaller target is always a subset of the sample for a larger one.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.frames import attach, unique_column_name
from tallyhouse.llm.text import WHITESPACE_DELIMITED_WORD, map_texts, split_words
from tallyhouse.storage.scratch import materialize

# Number of bits in the sampling hash, and number of additional bits each histogram pass resolves.
_DRAW_BITS, _BUCKET_BITS = 60, 10


def fixed_weights(weights: Mapping[str | None, float]) -> Column:
    """Return an expression that maps each source to its weight, defaulting to 0."""
    cases = [
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return F.coalesce(*cases, F.lit(0.0))


def repeating_weights(pattern: Sequence[float]) -> Column:
    """Assign weights by cycling through ``pattern``, with sources sorted in code point order, nulls last."""
    source_idx = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.lit([float(weight) for weight in pattern])[source_idx % len(pattern)]


def with_copy_counts(
    docs: DataFrame,
    weight: Column,
    fraction: float,
    max_epochs: int,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, the source's ``source_size`` and ``target``, and the row's number of ``copies`` in the mix.

    The total budget, ``fraction`` times the corpus size, is allocated by ``weight``, an expression over
    ``source`` and ``source_size``. Each target is capped at ``max_epochs`` times the source size, and the
    excess is redistributed by weight. The document at the threshold is included unless that increases the
    error, so a source misses its target by at most half that document's size. ``size`` defaults to the
    word count of ``text``.

    A null source is treated as its own source. Null and empty texts have size 0, and sources with size 0
    or without a positive weight get no copies. Long texts count in full and are never split. Rows with
    the same ``doc_id`` and text (null-safe) all count and get the same number of copies, so they act as one
    document at the threshold. Empty input produces empty output. Existing columns with these names are replaced.
    """
    if fraction < 0 or max_epochs < 0:
        raise ValueError("share and max_epochs must not be negative")
    hash_col = unique_column_name(docs, "draw")
    plan_col = unique_column_name(docs, "plan")
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _DRAW_BITS
    )
    sized_docs = docs.withColumns(
        {"size": _size_or_word_count(size), hash_col: sample_hash}
    )
    sizes = materialize(
        sized_docs.select("source", "size", F.col(hash_col).alias("draw")), "sizes"
    )
    targets = _compute_source_targets(sizes, weight, fraction, max_epochs)
    plans = attach(
        targets, _compute_sampling_thresholds(sizes, targets), source=F.col("source")
    ).select(
        "source",
        "source_size",
        "target",
        F.struct("epochs", "threshold").alias(plan_col),
    )
    extra_copy = F.when(F.col(hash_col) < F.col(plan_col)["threshold"], 1).otherwise(0)
    joined = attach(sized_docs, materialize(plans, "mix"), source=F.col("source"))
    return joined.withColumn("copies", F.col(plan_col)["epochs"] + extra_copy).drop(
        hash_col, plan_col
    )


def mix(
    docs: DataFrame,
    weight: Column,
    fraction: float,
    max_epochs: int,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus in the input schema, repeating each row by its count from ``with_copy_counts``."""
    nested = docs.select(
        "doc_id",
        "text",
        "source",
        _size_or_word_count(size).alias("size"),
        F.struct("*").alias("row"),
    )
    copy_counts = with_copy_counts(
        nested, weight, fraction, max_epochs, F.col("size"), seed
    )
    return copy_counts.select(
        "row", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("row.*")


def _size_or_word_count(size: Column | None) -> Column:
    if size is not None:
        return F.greatest(size.cast("long"), F.lit(0))
    # Counting with Spark's built-in functions would allocate a string for every word.
    return map_texts(
        F.col("text"),
        lambda texts: pa.array(split_words(texts, WHITESPACE_DELIMITED_WORD).counts),
        "long",
    )


def _compute_source_targets(
    sizes: DataFrame, weight: Column, fraction: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size and target, splitting the target into full ``epochs`` and a remainder (``rest``)."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        sources.withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0))),
        "sources",
    )
    cap = F.col("source_size") * float(max_epochs)

    # Water-filling: increase the scale (size per unit of weight) until no more sources reach their cap.
    scale = 0.0
    while True:
        is_capped = F.col("weight") * scale >= cap
        remaining_budget = F.sum("source_size") * fraction - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            break
        scale = next_scale
    return (
        sources.withColumn("target", F.least(F.col("weight") * scale, cap))
        .withColumn("epochs", F.expr("int(target / greatest(source_size, 1))"))
        .withColumn("rest", F.expr("target - epochs * source_size"))
    )


def _compute_sampling_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source with a remainder, find the hash ``threshold`` whose sampled size is closest to it."""
    boundaries = targets.where("rest > 0").selectExpr("source", "0L AS bucket", "rest")
    thresholds = []
    for shift in range(_DRAW_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        joined = attach(
            sizes,
            boundaries,
            source=F.col("source"),
            bucket=F.shiftright("draw", shift + _BUCKET_BITS),
        )
        histogram = (
            joined.where("rest IS NOT NULL")
            .groupBy("source", "rest", F.shiftright("draw", shift).alias("bucket"))
            .agg(
                F.sum("size").alias("size"),
                F.min("draw").alias("lowest"),
                F.max("draw").alias("highest"),
            )
        )
        preceding_size = F.sum("size").over(
            Window.partitionBy("source").orderBy("bucket")
        ) - F.col("size")
        cutoff_buckets = histogram.withColumn(
            "rest", F.col("rest") - preceding_size
        ).where("rest >= 0 AND rest < size")
        cutoff_buckets = materialize(cutoff_buckets, "thresholds")
        resolved = cutoff_buckets.where("lowest = highest")
        thresholds.append(
            resolved.selectExpr("source", "lowest + int(2 * rest >= size) AS threshold")
        )
        boundaries = cutoff_buckets.where("lowest < highest").select(
            "source", "bucket", "rest"
        )
        if boundaries.isEmpty():
            break
    return reduce(DataFrame.unionByName, thresholds)
