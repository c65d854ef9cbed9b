"""Data quality audits that report which rows are invalid and why, so they can be fixed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import is_on_the_hour
from tallyhouse.operators.interval_join import join_valid_at
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.timeline import Timelines, earlier_max, following

# Sentinel end time for open-ended intervals, in epoch microseconds.
_MAX_LONG = 2**63 - 1


def find_duplicate_keys(df: DataFrame, key_col: str) -> DataFrame:
    """Return duplicate non-null keys. ``distinct_rows`` is 1 for exact duplicates and higher for conflicting rows."""
    return (
        df.where(F.col(key_col).isNotNull())
        .groupBy(key_col, F.struct(*(name for name in df.columns if name != key_col)))
        .agg(F.count("*").alias("copies"))
        .groupBy(F.col(key_col).alias("key_value"))
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .where("row_count > 1")
    )


def find_missing_fields(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Return rows with a null in any required column, listing those columns in ``null_columns``."""
    null_columns = F.concat_ws(
        ",", *(F.when(F.col(name).isNull(), name) for name in required_cols)
    )
    return df.where(
        " OR ".join(f"`{name}` IS NULL" for name in required_cols)
    ).withColumn("null_columns", null_columns)


def find_orphan_transactions(
    transactions_df: DataFrame, users_df: DataFrame, snapshots_df: DataFrame
) -> DataFrame:
    """Return transactions whose user is not in the export. ``in_history`` distinguishes deleted from unknown users."""
    user_ids_df = users_df.select("user_id", F.lit(True).alias("exported")).union(
        snapshots_df.select("user_id", F.lit(False))
    )
    known_users_df = user_ids_df.groupBy("user_id").agg(
        F.max("exported").alias("exported")
    )
    return (
        join_lookup(
            transactions_df.where("user_id IS NOT NULL"), known_users_df, ["user_id"]
        )
        .where("exported IS NOT TRUE")
        .select(
            *transactions_df.columns, F.col("exported").isNotNull().alias("in_history")
        )
    )


def find_rate_defects(staged_rates_df: DataFrame) -> DataFrame:
    """Count candles that would cause duplicate, incorrect or missing valuations, by pair, open time and defect."""
    key_cols = ["base_currency", "quote_currency", "open_time"]
    price_cols = ["open_rate", "high_rate", "low_rate", "close_rate"]
    conditions = {
        "null_key": F.expr(" OR ".join(f"{name} IS NULL" for name in key_cols)),
        "off_hour": ~is_on_the_hour("open_time"),
        "null_close": F.col("close_rate").isNull(),
        "non_positive_close": F.col("close_rate") <= 0,
        "price_order": (F.col("high_rate") < F.greatest(*price_cols))
        | (F.col("low_rate") > F.least(*price_cols)),
    }
    counts_df = staged_rates_df.groupBy(*key_cols).agg(
        F.when(F.count("*") > 1, F.count("*")).alias("repeated"),
        *(
            F.count_if(condition).alias(defect)
            for defect, condition in conditions.items()
        ),
    )
    return counts_df.unpivot(
        key_cols, ["repeated", *conditions], "defect", "row_count"
    ).where("row_count > 0")


def find_snapshot_defects(snapshots_df: DataFrame) -> DataFrame:
    """Return users whose snapshot has multiple open rows, invalid intervals or overlapping intervals.

    No self-join is needed: with rows sorted by start time, a row overlaps another if and only if
    an earlier row ends after it starts or the next row starts before it ends.
    """
    valid_from = F.col("snapshot_valid_from")
    valid_to = F.col("snapshot_valid_to")
    has_duration = valid_from.isNotNull() & (
        valid_to.isNull() | (valid_from < valid_to)
    )
    # Empty or invalid intervals get null bounds, so they sort first and never overlap.
    intervals_df = snapshots_df.where("user_id IS NOT NULL").select(
        "user_id",
        valid_to.isNull().alias("is_open"),
        (valid_from.isNull() | (valid_from > valid_to)).alias("is_invalid"),
        F.when(has_duration, valid_from).alias("starts_at"),
        F.when(
            has_duration, F.coalesce(F.unix_micros(valid_to), F.lit(_MAX_LONG))
        ).alias("ends"),
    )
    timelines = Timelines.of(intervals_df, ["user_id"], ["starts_at"])
    windowed_df = timelines.measure(
        reach=earlier_max("ends"), next_start=following("starts_at")
    ).rows()
    has_overlap = (F.col("reach") > F.unix_micros("starts_at")) | (
        F.unix_micros("next_start") < F.col("ends")
    )
    return (
        windowed_df.groupBy("user_id")
        .agg(
            F.count("*").alias("versions"),
            F.count_if("is_open").alias("open_rows"),
            F.count_if("is_invalid").alias("invalid_rows"),
            F.count_if(has_overlap).alias("overlapping_rows"),
        )
        .where("open_rows > 1 OR invalid_rows > 0 OR overlapping_rows > 0")
    )


def find_fact_exclusions(
    transactions_df: DataFrame, kyc_history_df: DataFrame
) -> DataFrame:
    """Return transaction rows excluded from the fact table for a missing KYC level, each with its ``reason``."""
    columns = ["txn_id", "user_id", "status", "created_at"]
    versions_df = kyc_history_df.select(
        "user_id", "kyc_level", "valid_from", "valid_to"
    )
    joined_df = join_valid_at(
        transactions_df.select(columns), versions_df, "user_id", "created_at", "left"
    )
    history_users_df = kyc_history_df.select(
        "user_id", F.lit(True).alias("captured")
    ).distinct()
    return join_lookup(
        joined_df.where("kyc_level IS NULL"), history_users_df, ["user_id"]
    ).select(*columns, _exclusion_reason())


def _exclusion_reason() -> Column:
    return (
        F.when(F.col("user_id").isNull(), "null_user")
        .when(F.col("created_at").isNull(), "null_time")
        .when(F.col("captured").isNull(), "no_history")
        .when(F.col("valid_from").isNull(), "no_version")
        .otherwise("null_level")
        .alias("reason")
    )
