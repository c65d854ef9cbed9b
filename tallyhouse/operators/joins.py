"""Equi-join helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import HOUR, WEEK, interval
from tallyhouse.operators.skew import key_hash


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a lookup table aggregated by the same keys.

    Spark's skew join optimization applies only when both sides come directly from a shuffle, and
    Spark skips the shuffle for a side already partitioned by the join keys. Adding the key hash to
    the join forces that shuffle. Neither is needed for a lookup below the broadcast threshold.
    """
    select_exprs = ["*", f"{key_hash(keys)} AS _hash"]
    return (
        df.selectExpr(select_exprs)
        .join(lookup.selectExpr(select_exprs), ["_hash", *keys], how)
        .drop("_hash")
    )


def null_safe_semi_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys occur in ``other``, using null-safe equality."""
    return _filter_by_keys(df, other, keys, "left_semi")


def null_safe_anti_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys do not occur in ``other``, using null-safe equality."""
    return _filter_by_keys(df, other, keys, "left_anti")


def upsert_rows(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``target``, replacing rows with matching keys and inserting the rest."""
    return null_safe_anti_join(target, updates, keys).unionByName(updates)


def diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between the tables; ``is_new`` is true if ``new`` has more."""
    combined = old.withColumn("_surplus", F.lit(-1)).unionByName(
        new.withColumn("_surplus", F.lit(1))
    )
    count_diffs = (
        combined.groupBy(old.columns)
        .agg(F.sum("_surplus").alias("_surplus"))
        .where("_surplus != 0")
    )
    return count_diffs.withColumn("is_new", F.col("_surplus") > 0).drop("_surplus")


def explode_hours(
    df: DataFrame, hour_col: str, start: Column, end: Column
) -> DataFrame:
    """Explode each row into one row per hour from ``start`` to ``end``, inclusive.

    Explodes by week first to keep the intermediate arrays small.
    """
    weeks = df.withColumn(hour_col, F.explode(F.sequence(start, end, interval(WEEK))))
    end_of_week = F.least(F.col(hour_col) + interval(WEEK - HOUR), end)
    return weeks.withColumn(
        hour_col, F.explode(F.sequence(hour_col, end_of_week, interval(HOUR)))
    )


def fill_missing_dates(
    daily_counts: DataFrame, date_col: str, active_condition: str
) -> DataFrame:
    """Return counts for every date from the first to the last matching ``active_condition``, zero-filling gaps."""
    date_range = daily_counts.where(active_condition).selectExpr(
        f"sequence(min({date_col}), max({date_col})) AS days"
    )
    return (
        date_range.selectExpr(f"explode(days) AS {date_col}")
        .join(daily_counts, date_col, "left")
        .fillna(0)
    )


def _filter_by_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys = other.selectExpr(*(f"`{key}` AS `_other_{key}`" for key in keys))
    return df.join(
        other_keys,
        F.expr(" AND ".join(f"`{key}` <=> `_other_{key}`" for key in keys)),
        how,
    )
