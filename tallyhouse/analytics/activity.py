"""User activity metrics: retention, active users and sessions.

Retention and active user counts first deduplicate transactions to one row per user and month or day,
which limits the skew that high-volume accounts can cause in joins and windows.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.times import MINUTE, to_micros, month_of
from tallyhouse.models.selection import (
    completed,
    filter_not_null,
    drop_exact_duplicates,
)
from tallyhouse.operators.joins import fill_missing_dates
from tallyhouse.operators.timeline import Timelines, previous, running_sum
from tallyhouse.settings import COMPLETED


def build_signup_cohorts(users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each user's earliest ``signed_up_at`` with its ``cohort_month``, and the ``cohort_size`` per month."""
    signed_up_at = F.min("created_at")
    by_user = filter_not_null(users, "user_id", "created_at").groupBy("user_id")
    user_cohorts = by_user.agg(
        signed_up_at.alias("signed_up_at"), month_of(signed_up_at).alias("cohort_month")
    )
    return user_cohorts, user_cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )


def cohort_retention(users: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute the share of each cohort with a completed transaction in its signup month and each later month."""
    user_cohorts, cohort_sizes = build_signup_cohorts(users)
    active_months = (
        completed(transactions)
        .select("user_id", month_of("created_at").alias("month"))
        .distinct()
    )
    return (
        active_months.join(user_cohorts, "user_id")
        .where("month >= cohort_month")
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(F.count("*").alias("active_users"))
        .join(cohort_sizes, "cohort_month")
        .select("cohort_month", "months_since", "cohort_size", "active_users")
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )


def rolling_active_users(
    transactions: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute exact daily counts of new users and of active users in each trailing window.

    On any date, a user is counted only through their most recent active day. Active days can therefore be
    aggregated by the gap until the next one, without exploding users per window or double counting them.
    """
    max_window_days = max(window_days)
    trades = filter_not_null(completed(transactions), "user_id", "created_at")
    active_days = trades.select(
        "user_id", F.to_date("created_at").alias("day")
    ).distinct()
    user_window = Window.partitionBy("user_id").orderBy("day")
    activity_intervals = active_days.select(
        "day",
        F.least(
            F.datediff(F.lead("day").over(user_window), "day"), F.lit(max_window_days)
        ).alias("stays_latest"),
        F.lag("day").over(user_window).isNull().alias("is_first"),
    )
    daily_counts = (
        activity_intervals.groupBy("day", "stays_latest", "is_first")
        .agg(F.count("*").alias("users"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("stays_latest") - 1)))
        .groupBy(F.date_add("day", "age").alias("activity_date"))
        .agg(
            *(
                F.sum(F.when(F.col("age") < days, F.col("users"))).alias(
                    f"active_{days}d"
                )
                for days in window_days
            ),
            F.sum(
                F.when(F.col("is_first") & (F.col("age") == 0), F.col("users"))
            ).alias("new_users"),
            F.min("age").alias("least_age"),
        )
    )
    return fill_missing_dates(daily_counts, "activity_date", "least_age = 0").drop(
        "least_age"
    )


def trading_sessions(
    transactions: DataFrame, gap: timedelta = 30 * MINUTE
) -> DataFrame:
    """Sessionize each user's transactions. Inactivity longer than ``gap`` starts a new session."""

    def aggregate_sessions(trades: DataFrame) -> DataFrame:
        return trades.groupBy("user_id", "session_no").agg(
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("ended_at"),
            F.count("*").alias("transaction_count"),
            F.count_if("is_completed").alias("completed_count"),
            F.count_distinct("destination_currency").alias("currency_count"),
        )

    valid_transactions = filter_not_null(transactions, "user_id", "created_at")
    is_completed = (F.col("status") == COMPLETED).alias("is_completed")
    trades = drop_exact_duplicates(valid_transactions).select(
        "user_id", "created_at", "destination_currency", is_completed
    )
    return (
        Timelines.of(trades, ["user_id"], ["created_at"], like=valid_transactions)
        .measure(last_at=previous("unix_micros(created_at)"))
        .measure(
            session_no=running_sum(
                f"if(unix_micros(created_at) - last_at <= {to_micros(gap)}, 0, 1)"
            )
        )
        .transform(aggregate_sessions)
        .rows()
    )
