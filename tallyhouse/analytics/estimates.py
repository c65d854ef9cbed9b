"""Fast metrics for dashboards and limit setting, computed from bounded-size summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import calendar_periods, month_of
from tallyhouse.models.selection import completed, filter_not_null
from tallyhouse.operators.ranking import exact_percentiles, top_n_per_key

# 2**15 HyperLogLog registers: at most 32 KB a day, and a standard error of about 0.6%.
SKETCH_PRECISION = 15


def daily_user_sketches(transactions: DataFrame) -> DataFrame:
    """Return the completed transaction count and a HyperLogLog sketch of user IDs for each day."""
    trades = filter_not_null(completed(transactions), "user_id", "created_at")
    # Hash first so that empty IDs are counted; the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_PRECISION)
    return trades.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count("*").alias("trades"), sketch.alias("users")
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate active users per day, month and quarter by merging the daily sketches."""
    return (
        sketches.select("*", calendar_periods("day", ["day", "month", "quarter"]))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("trades").alias("transaction_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def compute_amount_quantiles(
    transactions: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute quantiles of completed transaction amounts per source currency.

    Spark's quantile sketch uses doubles and can return values that are not in the data. Refining a
    histogram in a second scan returns actual amounts with no rank error.
    """
    amounts = filter_not_null(
        completed(transactions), "source_currency", "source_amount"
    )
    return exact_percentiles(
        amounts, ["source_currency"], "source_amount", percentiles
    ).selectExpr(
        "source_currency",
        "percent AS percent_point",
        "group_size AS value_count",
        "source_amount AS approx_amount",
    )


def find_heavy_hitters(transactions: DataFrame, k: int = 100) -> DataFrame:
    """Find users who account for at least ``1 / k`` of a month's transactions, with exact counts.

    At most ``k`` users can reach that share, so only each month's top ``k`` are joined to
    the monthly totals.
    """
    trades = filter_not_null(transactions, "user_id", "created_at").select(
        month_of("created_at").alias("month_start"), "user_id"
    )
    user_counts = trades.groupBy("month_start", "user_id").agg(
        F.count("*").alias("approx_count")
    )
    monthly_totals = user_counts.groupBy("month_start").agg(
        F.sum("approx_count").alias("month_rows")
    )
    return (
        top_n_per_key(user_counts, ["month_start"], "approx_count DESC", k, "place")
        .join(monthly_totals, "month_start")
        .where(F.col("approx_count") * k >= F.col("month_rows"))
        .select("month_start", "user_id", "month_rows", "approx_count")
    )
