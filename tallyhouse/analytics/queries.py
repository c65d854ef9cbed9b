"""Named reports. Each reads its input tables from a built warehouse or derives them from a landing folder."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import (
    activity,
    estimates,
    flows,
    kyc,
    limits,
    pricing,
    volume,
)
from tallyhouse.models.dataset import Dataset
from tallyhouse.models.selection import completed
from tallyhouse.rates.series import get_hourly_prices
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.upsert import upsert
from tallyhouse.storage.warehouse import MARTS, Warehouse


def _load_fact(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder)["fct_transactions"]


def _load_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder)["stg_transactions"]


def _load_hourly_prices(spark: SparkSession, folder: str) -> DataFrame:
    return get_hourly_prices(Dataset(spark, folder)["stg_rates"])


def usd_valuation_direct_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction's USD value at the market price for its hour."""
    valued_df = pricing.value_at_market(
        _load_transactions(spark, folder), _load_hourly_prices(spark, folder)
    )
    return valued_df.select(
        "txn_id", "user_id", "status", "created_at", "usd_value", "method"
    )


def usd_valuation_last_known_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction's USD value at the latest price as of transaction time, up to a day old."""
    valued_df = pricing.value_at_last_known_price(
        _load_transactions(spark, folder), _load_hourly_prices(spark, folder)
    )
    return valued_df.select(
        "txn_id", "user_id", "created_at", "priced_currency", "rate_hour", "usd_value"
    )


def valuation_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return transaction counts by USD valuation method, per month and currency pair."""
    return pricing.valuation_coverage(
        Dataset(spark, folder)["int_transactions_with_usd"]
    )


def valuation_market_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compare completed USD volume in the marts with its market value, per month and source currency."""
    return pricing.compute_market_value_gap(
        _load_fact(spark, folder), _load_hourly_prices(spark, folder)
    )


def execution_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Return the market value paid and received by users, per day and currency pair."""
    return pricing.execution_spread(
        _load_transactions(spark, folder), _load_hourly_prices(spark, folder)
    )


def volume_by_kyc_level(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly completed volume by historical and current KYC level."""
    return kyc.compute_volume_by_level(
        Dataset(spark, folder)["transactions_with_historical_kyc"]
    )


def kyc_level_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per continuous period that a user spent at a KYC level."""
    return kyc.build_level_periods(Dataset(spark, folder)["int_user_kyc_history"])


def kyc_transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly KYC level transitions, with the median time spent at the previous level."""
    return kyc.build_transition_matrix(
        materialize(kyc_level_spells(spark, folder), "spells")
    )


def kyc_verification_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of each signup cohort that reaches each KYC level, and the median time to reach it."""
    dataset = Dataset(spark, folder)
    return kyc.build_verification_funnel(
        dataset["stg_users"], dataset["int_user_kyc_history"]
    )


def kyc_month_end_population(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-end user counts per KYC level."""
    return kyc.count_month_end_users(Dataset(spark, folder)["snapshot_users"])


def kyc_upgrade_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's completed transaction count and volume in the 30 days before and after a KYC upgrade."""
    trades = completed(_load_fact(spark, folder)).select(
        "user_id", "status", "created_at", "usd_value_estimated"
    )
    return kyc.compute_upgrade_impact(
        materialize(kyc_level_spells(spark, folder), "spells"),
        materialize(trades, "trades"),
    )


def kyc_audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible sample of 25 completed transactions per month and KYC level."""
    return kyc.draw_audit_sample(_load_fact(spark, folder))


def user_rolling_24h_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return each completed transaction with the user's trailing 24-hour transaction count and USD volume."""
    rename_map = {"trailing_count": "count_24h", "trailing_usd": "usd_24h"}
    return (
        volume.compute_trailing_volume(_load_fact(spark, folder))
        .withColumnsRenamed(rename_map)
        .drop("usd_value_estimated")
    )


def kyc_limit_breaches(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return completed transactions after which the user's 24-hour volume exceeds the limit for their KYC level."""
    dataset = Dataset.for_job(spark, folder, warehouse or folder)
    return limits.find_limit_breaches(
        dataset["fct_transactions"], dataset["kyc_limits"]
    )


def calendar_volume_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return completed volume and exact active user counts by day, month, quarter, year and overall."""
    return volume.build_calendar_rollup(_load_fact(spark, folder))


def top_users_by_kyc_level(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten users by completed USD volume per month and KYC level."""
    return volume.get_top_users(_load_fact(spark, folder))


def user_volume_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of completed USD volume across user deciles."""
    return volume.compute_volume_deciles(_load_fact(spark, folder))


def transaction_size_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact median and upper percentiles of transaction size per month and KYC level."""
    return volume.compute_size_percentiles(_load_fact(spark, folder))


def currency_net_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily amounts bought and sold per currency, and the cumulative net flow."""
    return flows.compute_currency_net_flow(_load_transactions(spark, folder))


def user_month_end_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-end net traded positions per user and currency."""
    return flows.compute_month_end_positions(_load_transactions(spark, folder))


def fifo_cost_basis(spark: SparkSession, folder: str) -> DataFrame:
    """Return realised proceeds, FIFO cost basis and remaining holdings per user and currency."""
    return flows.fifo_cost_basis(_load_transactions(spark, folder))


def conversion_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Return chains of transactions in which each spends the exact proceeds of an earlier one."""
    return flows.conversion_chains(_load_transactions(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly trading retention for each signup cohort."""
    dataset = Dataset(spark, folder)
    return activity.cohort_retention(dataset["stg_users"], dataset["stg_transactions"])


def rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact 1-day, 7-day and 30-day active user counts and the new user count for each day."""
    return activity.rolling_active_users(_load_transactions(spark, folder))


def trading_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's trading sessions, split on more than 30 minutes of inactivity."""
    return activity.trading_sessions(_load_transactions(spark, folder))


def approx_active_users(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert daily HyperLogLog sketches and use them to estimate active users per day, month and quarter."""
    sketch_table = Warehouse(spark, warehouse).table(
        MARTS, "daily_user_sketches", key=["day"]
    )
    upsert(
        sketch_table, estimates.daily_user_sketches(_load_transactions(spark, folder))
    )
    return estimates.estimate_active_users(sketch_table.read())


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return quantiles of completed transaction amounts per source currency."""
    return estimates.compute_amount_quantiles(_load_transactions(spark, folder))


def heavy_hitter_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return users who account for at least 1% of a month's transactions."""
    return estimates.find_heavy_hitters(_load_transactions(spark, folder))
