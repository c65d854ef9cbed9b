"""Distribution of completed USD volume in the fact table by time, user and transaction size."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import USD, sum_or_zero
from tallyhouse.functions.times import DAY, calendar_periods, month_of
from tallyhouse.models.selection import completed, filter_not_null
from tallyhouse.operators.ranking import exact_percentiles, rank_values, top_n_per_key
from tallyhouse.operators.timeline import with_trailing_sums
from tallyhouse.storage.scratch import materialize

_MONTH_AND_LEVEL = ["month_start", "historical_kyc_level"]


def _filter_completed_with_usd_value(fact_df: DataFrame) -> DataFrame:
    return filter_not_null(completed(fact_df), "usd_value_estimated").withColumn(
        "month_start", month_of("transaction_date")
    )


def compute_trailing_volume(fact_df: DataFrame, period: timedelta = DAY) -> DataFrame:
    """Return each completed transaction with its user's transaction count and USD volume over the trailing period."""
    usd_col = "usd_value_estimated"
    trades_df = completed(fact_df).select(
        "txn_id", "user_id", "created_at", "historical_kyc_level", usd_col
    )
    materialized_df = materialize(trades_df, "trades")
    return with_trailing_sums(
        materialized_df,
        ["user_id"],
        "created_at",
        period,
        trailing_count="1",
        trailing_usd=usd_col,
    )


def build_calendar_rollup(fact_df: DataFrame) -> DataFrame:
    """Aggregate completed transaction count, volume and exact active users by day, month, quarter, year and overall.

    A user is counted on their first active day in a period, i.e. the day whose previous active day is before
    the period start. This turns the distinct count into a sum and avoids duplicating user rows for each grain.
    """
    previous_day = F.lag("transaction_date").over(
        Window.partitionBy("user_id").orderBy("transaction_date")
    )
    user_daily_df = (
        completed(fact_df)
        .groupBy("user_id", "transaction_date")
        .agg(F.count("*").alias("trades"), F.sum("usd_value_estimated").alias("usd"))
        .withColumn("previous_day", previous_day)
    )
    daily_df = user_daily_df.groupBy("transaction_date", "previous_day").agg(
        F.count("*").alias("users"),
        F.sum("trades").alias("trades"),
        F.sum("usd").alias("usd"),
    )
    is_first_in_period = F.col("previous_day").isNull() | (
        F.col("previous_day") < F.col("period_start")
    )
    return (
        daily_df.select(
            "*",
            calendar_periods(
                "transaction_date", ["day", "month", "quarter", "year", "all"]
            ),
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("trades").alias("transaction_count"),
            sum_or_zero("usd").alias("total_usd_volume"),
            F.sum(F.when(is_first_in_period, F.col("users"))).alias("active_users"),
        )
    )


def get_top_users(fact_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the users with the highest completed USD volume for each month and KYC level."""
    agg_exprs = [
        F.sum("usd_value_estimated").alias("total_usd_volume"),
        F.count("*").alias("transaction_count"),
    ]
    user_totals_df = (
        _filter_completed_with_usd_value(fact_df)
        .groupBy(*_MONTH_AND_LEVEL, "user_id")
        .agg(*agg_exprs)
    )
    ranked_df = top_n_per_key(
        user_totals_df,
        _MONTH_AND_LEVEL,
        "total_usd_volume DESC, user_id",
        top_n,
        "volume_rank",
    )
    return ranked_df.select(
        *_MONTH_AND_LEVEL,
        "volume_rank",
        "user_id",
        "total_usd_volume",
        "transaction_count",
    )


def compute_volume_deciles(fact_df: DataFrame) -> DataFrame:
    """Group users into deciles by descending volume and compute each decile's share of the total.

    Users with equal volume are interchangeable here, so each distinct volume is ranked once and its
    users are then distributed across the deciles that their positions span.
    """
    volumes_df = (
        completed(fact_df)
        .groupBy("user_id")
        .agg(sum_or_zero("usd_value_estimated").alias("volume"))
    )
    rank_ranges_df = rank_values(
        materialize(volumes_df.select("volume"), "volumes"), [], "volume"
    ).selectExpr(
        "volume",
        "group_size AS users",
        "group_size - below - copies AS first",
        "group_size - below AS beyond",
    )
    # With zero-based indexing, decile t covers positions from ceil(t * users / 10) up to the start of the next decile.
    exploded_df = rank_ranges_df.selectExpr(
        "*",
        "explode(sequence(10 * first DIV users, 10 * (beyond - 1) DIV users)) AS tenth",
    )
    users_in_decile = F.expr(
        "least(beyond, ((tenth + 1) * users + 9) DIV 10) - greatest(first, (tenth * users + 9) DIV 10)"
    )
    deciles_df = exploded_df.groupBy(
        (F.col("tenth") + 1).cast("int").alias("decile")
    ).agg(
        F.sum(users_in_decile).alias("user_count"),
        F.sum(F.col("volume") * users_in_decile).cast(USD).alias("total_usd_volume"),
        F.min("volume").alias("min_usd_volume"),
        F.max("volume").alias("max_usd_volume"),
    )
    summary_df = deciles_df.agg(
        F.collect_list(F.struct("*")).alias("rows"),
        F.sum("total_usd_volume").alias("overall"),
    )
    volume_share = F.try_divide(
        F.col("total_usd_volume").cast("double"), F.col("overall").cast("double")
    )
    return (
        summary_df.select(F.inline("rows"), "overall")
        .withColumn("volume_share", volume_share)
        .drop("overall")
    )


def compute_size_percentiles(
    fact_df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles and the maximum of completed transaction values by month and KYC level."""
    value_col = "usd_value_estimated"
    values_df = materialize(
        _filter_completed_with_usd_value(fact_df).select(*_MONTH_AND_LEVEL, value_col),
        "sizes",
    )
    aliases = {pct: f"p{pct}_usd" for pct in percentiles} | {100: "max_usd"}
    return (
        exact_percentiles(values_df, _MONTH_AND_LEVEL, value_col, list(aliases))
        .groupBy(*_MONTH_AND_LEVEL, F.col("group_size").alias("value_count"))
        .agg(
            *(
                F.expr(f"max({value_col}) FILTER (WHERE percent = {pct}) AS {alias}")
                for pct, alias in aliases.items()
            )
        )
    )
