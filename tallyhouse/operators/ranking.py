"""Top-N rows per key and exact value ranks, without shuffling a whole group to a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.skew import key_hash
from tallyhouse.operators.timeline import Timelines, running_sum

# Histogram bins per natural-log unit: each bin's width is about 0.1% of the magnitude of its values.
BINS_PER_LOG_UNIT = 1000


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows per key by the SQL ``order_by`` clause, numbered from 1 in ``rank_col``.

    Null is a valid key. Spark applies limits of up to 1,000 to each input partition before the shuffle,
    so a hot key sends at most ``n`` rows per partition. The key hash is the leading sort column because
    IDs share long prefixes, which would otherwise force a full row comparison at every step.
    """
    window = f"PARTITION BY {key_hash(keys)}, {', '.join(keys)} ORDER BY {order_by}"
    return df.selectExpr("*", f"row_number() OVER ({window}) AS {rank_col}").where(
        f"{rank_col} <= {n}"
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row per key by the SQL ``order_by`` clause. ``DESC`` puts nulls last."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def rank_values(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    wanted: Callable[[], Column] | None = None,
) -> DataFrame:
    """Rank the distinct non-null values of ``value_col`` in ascending order within each group.

    Returns the keys and the value with ``copies`` (rows with that value), ``below`` (rows with a
    smaller value) and ``group_size``. A log-scale histogram, whose size is independent of the row
    count, provides each bin's offset. Values are then sorted only within their bin, and skewed bins
    are sorted in slices.

    ``wanted`` builds a predicate on the three counts. It is applied to bins as well as to values, so
    irrelevant bins are pruned before sorting.
    """
    predicate = wanted() if wanted else F.lit(True)
    group_key = F.struct(*keys) if keys else F.lit(0)
    binned = df.where(F.col(value_col).isNotNull()).select(
        group_key.alias("_group"), value_col, _bin(value_col).alias("_bin")
    )

    bin_window = Window.partitionBy("_group").orderBy("_bin")
    offsets = (
        binned.groupBy("_group", "_bin")
        .agg(F.count("*").alias("copies"))
        .withColumn("below", F.sum("copies").over(bin_window) - F.col("copies"))
        .withColumn("group_size", F.sum("copies").over(Window.partitionBy("_group")))
        .where(predicate)
        .drop("copies")
    )
    candidates = binned.join(offsets, ["_group", "_bin"])
    value_counts = candidates.groupBy(*offsets.columns, value_col).agg(
        F.count("*").alias("copies")
    )
    return (
        Timelines.of(value_counts, ["_group", "_bin"], [value_col], like=binned)
        .measure(so_far=running_sum("copies"))
        .rows()
        .withColumn("below", F.expr("below + so_far - copies"))
        .where(predicate)
        .select(
            *(f"_group.{key}" for key in keys),
            value_col,
            "copies",
            "below",
            "group_size",
        )
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Compute nearest-rank percentiles: per group and ``percent``, the value at rank ``ceil(percent * n / 100)``.

    Returns the keys, ``percent``, the value and ``group_size``. Nulls are ignored.
    """

    def get_matching_percents() -> Column:
        def is_in_rank_range(percent: Column) -> Column:
            rank_times_100 = percent * F.col("group_size")
            return rank_times_100.between(
                F.col("below") * 100 + 1, (F.col("below") + F.col("copies")) * 100
            )

        return F.filter(F.lit(list(percents)), is_in_rank_range)

    ranked = rank_values(
        df, keys, value_col, wanted=lambda: F.size(get_matching_percents()) > 0
    )
    return ranked.select(
        *keys,
        F.explode(get_matching_percents()).alias("percent"),
        value_col,
        "group_size",
    )


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the ``group_size`` and exact ``median`` of the non-null values per key.

    For an even number of values, the median is the mean of the middle two.
    """

    def contains_median_rank() -> Column:
        return F.col("group_size").between(
            2 * F.col("below"), 2 * (F.col("below") + F.col("copies"))
        )

    middle_values = rank_values(df, keys, value_col, wanted=contains_median_rank)
    return middle_values.groupBy(*keys, "group_size").agg(
        F.avg(value_col).alias("median")
    )


def _bin(value_col: str) -> Column:
    """Return a non-decreasing log-scale bin index, measuring values in units of an amount's last decimal place."""
    units = F.col(value_col).cast("double") * 1e10
    return F.floor(F.signum(units) * F.log1p(F.abs(units)) * BINS_PER_LOG_UNIT)
