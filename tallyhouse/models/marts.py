"""Marts built on the fact table: the user dimension, daily and monthly volume, and historical vs. current KYC."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.selection import completed
from tallyhouse.operators.joins import join_lookup
from tallyhouse.settings import COMPLETED


def _is_completed() -> Column:
    return F.col("status") == COMPLETED


def _completed_usd() -> Column:
    return F.when(_is_completed(), F.col("usd_value_estimated"))


def select_current_users(users: DataFrame) -> DataFrame:
    """Select the staged user columns, renamed to match the user dimension."""
    return users.selectExpr(
        "user_id",
        "kyc_level AS current_kyc_level",
        "created_at AS user_created_at",
        "updated_at AS user_last_updated",
    )


def user_dimension(users: DataFrame, history: DataFrame, fact: DataFrame) -> DataFrame:
    """Build the user dimension by enriching staged users with lifetime KYC and trading metrics.

    ``total_kyc_changes`` counts all versions, including the first. Versions and transactions are
    unioned before aggregation, so together they need only one shuffle and one join.
    """
    versions = history.select("user_id", "kyc_version", "valid_from")
    transactions = fact.select("user_id", "created_at", "status", "usd_value_estimated")
    lifetime_metrics = (
        versions.unionByName(transactions, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            F.count("kyc_version").alias("total_kyc_changes"),
            F.min("valid_from").alias("first_kyc_date"),
            F.max("valid_from").alias("last_kyc_change_date"),
            F.count("created_at").alias("total_transactions"),
            F.count_if(_is_completed()).alias("completed_transactions"),
            F.min("created_at").alias("first_transaction_date"),
            F.max("created_at").alias("last_transaction_date"),
            F.sum(_completed_usd()).alias("total_usd_volume"),
        )
    )
    zero_fill_cols = (
        "total_kyc_changes",
        "total_transactions",
        "completed_transactions",
        "total_usd_volume",
    )
    return (
        join_lookup(select_current_users(users), lifetime_metrics, ["user_id"])
        .withColumns({name: F.coalesce(name, F.lit(0)) for name in zero_fill_cols})
        .withColumn(
            "user_status",
            F.when(F.col("total_transactions") > 0, "active").otherwise("inactive"),
        )
    )


def daily_volume(fact: DataFrame) -> DataFrame:
    """Aggregate transaction counts and completed USD volume per day and currency pair.

    Transactions that are not completed contribute zero, so the volume is null only when every
    transaction in the group is completed and has a null USD value.
    """
    return fact.groupBy(
        "transaction_date", "source_currency", "destination_currency"
    ).agg(
        F.count("*").alias("transaction_count"),
        F.count_if(_is_completed()).alias("completed_transactions"),
        F.sum(_completed_usd().otherwise(0)).alias("total_usd_volume"),
        F.avg(_completed_usd()).alias("avg_usd_per_transaction"),
    )


def monthly_volume(fact: DataFrame) -> DataFrame:
    """Aggregate completed transactions by month: USD volume, count, exact active user count and average size."""
    calendar_aliases = {
        "transaction_month_start": "month",
        "transaction_year": "year",
        "transaction_month": "month_number",
        "transaction_quarter": "quarter",
    }
    by_month = (
        completed(fact)
        .withColumnsRenamed(calendar_aliases)
        .groupBy(*calendar_aliases.values())
    )
    return by_month.agg(
        F.sum("usd_value_estimated").alias("total_usd_volume"),
        F.count("*").alias("total_transactions"),
        F.count_distinct("user_id").alias("active_users"),
        F.avg("usd_value_estimated").alias("avg_transaction_size"),
    )


def kyc_then_and_now(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Inner join completed transactions to the user dimension to compare historical and current KYC levels."""
    is_unchanged = F.col("historical_kyc_level") == F.col("current_kyc_level")
    return join_lookup(
        completed(fact),
        users.select("user_id", "current_kyc_level"),
        ["user_id"],
        "inner",
    ).select(
        "txn_id",
        "user_id",
        "status",
        "source_currency",
        "destination_currency",
        "created_at",
        "usd_value_estimated",
        "historical_kyc_level",
        "current_kyc_level",
        F.when(is_unchanged, "unchanged")
        .otherwise("changed")
        .alias("kyc_change_status"),
        "kyc_version",
    )
