"""Named market rate queries. Files are written to the warehouse at ``warehouse`` or a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.dataset import Dataset
from tallyhouse.rates import cross_rates, series
from tallyhouse.sources.inputs import LandingZone
from tallyhouse.sources.rate_files import CURRENCY_EXPORT, parse_rate_lines
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.warehouse import Warehouse


def _load_hourly_prices(spark: SparkSession, folder: str) -> DataFrame:
    return series.get_hourly_prices(Dataset(spark, folder)["stg_rates"])


def rate_gap_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ranges of consecutive hours in which a currency has no valid USDT price."""
    return series.find_price_gaps(_load_hourly_prices(spark, folder))


def rates_forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Return a forward-filled hourly price series per currency, with the age of each price."""
    return series.forward_fill(_load_hourly_prices(spark, folder))


def daily_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up hourly candles into daily candles."""
    return series.daily_candles(Dataset(spark, folder)["stg_rates"])


def rate_rolling_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly returns and their trailing 24-hour volatility."""
    return series.compute_rolling_volatility(_load_hourly_prices(spark, folder))


def currency_return_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the pairwise correlation of hourly returns between currencies."""
    return series.compute_return_correlations(_load_hourly_prices(spark, folder))


def rate_smoothing_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly prices with their smoothed trend, flagging outliers that deviate from it."""
    return series.flag_trend_outliers(_load_hourly_prices(spark, folder))


def cross_rate_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return each currency's hourly USDT price via the shortest path of quoted pairs."""
    return cross_rates.cross_rate_paths(Dataset(spark, folder)["stg_rates"])
