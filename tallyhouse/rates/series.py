"""Hourly USDT price series and derived time series metrics.

Candles are first reduced to one price per currency and hour, with partial aggregation collapsing
duplicates before the shuffle. This leaves at most 8,784 rows per currency per year regardless of
input size, so windows partitioned by currency are safe here.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.times import (
    HOUR,
    interval,
    is_on_the_hour,
    to_micros,
    elapsed_whole_units,
)
from tallyhouse.models.selection import filter_not_null
from tallyhouse.operators.correlation import compute_correlation_matrix
from tallyhouse.operators.joins import explode_hours
from tallyhouse.operators.ranking import first_per_key
from tallyhouse.operators.smoothing import with_exponential_smoothing
from tallyhouse.settings import USDT


def is_valid_candle() -> Column:
    """Return a predicate for staged candles that open on the hour and have a positive close."""
    return is_on_the_hour("open_time") & (F.col("close_rate") > 0)


def get_hourly_prices(staged_rates: DataFrame, usdt: str = USDT) -> DataFrame:
    """Return the highest valid USDT ``close_rate`` per ``base_currency`` and ``hour_start``."""
    candles = staged_rates.where(
        (F.col("quote_currency") == usdt)
        & F.col("base_currency").isNotNull()
        & is_valid_candle()
    )
    by_hour = candles.groupBy("base_currency", F.col("open_time").alias("hour_start"))
    return by_hour.agg(F.max("close_rate").alias("close_rate"))


def _hourly_window() -> WindowSpec:
    return Window.partitionBy("base_currency").orderBy("hour_start")


def find_price_gaps(prices: DataFrame) -> DataFrame:
    """Return the ranges of missing hours between consecutive prices of each currency."""
    gaps = prices.select(
        "base_currency",
        (F.col("hour_start") + interval(HOUR)).alias("gap_start"),
        F.lead("hour_start").over(_hourly_window()).alias("gap_end"),
    )
    return gaps.withColumn(
        "missing_hours", elapsed_whole_units("gap_start", "gap_end", HOUR)
    ).where("missing_hours > 0")


def forward_fill(prices: DataFrame, max_age_hours: int | None = None) -> DataFrame:
    """Forward-fill each currency's hourly prices and add an ``age_hours`` column.

    Filling is limited to ``max_age_hours`` if given, otherwise to the latest hour across all currencies.
    """
    if max_age_hours is None:
        fill_until = prices.agg(F.max("hour_start")).scalar()
    else:
        fill_until = F.col("hour_start") + interval(max_age_hours * HOUR)
    hour_before_next = F.lead("hour_start").over(_hourly_window()) - interval(HOUR)
    ranges = prices.withColumn(
        "last_hour", F.least(hour_before_next, fill_until)
    ).withColumnRenamed("hour_start", "quoted")
    filled = explode_hours(ranges, "hour_start", F.col("quoted"), F.col("last_hour"))
    age = elapsed_whole_units("quoted", "hour_start", HOUR)
    return filled.select(
        "base_currency", "hour_start", "close_rate", age.alias("age_hours")
    )


def compute_log_returns(prices: DataFrame) -> DataFrame:
    """Compute the hourly ``log_return``, which is null if the previous hour has no price."""
    close = F.col("close_rate").cast("double")
    is_consecutive = F.lag("hour_start").over(_hourly_window()) == F.col(
        "hour_start"
    ) - interval(HOUR)
    log_return = F.when(
        is_consecutive, F.log(close / F.lag(close).over(_hourly_window()))
    )
    return prices.select("base_currency", "hour_start", log_return.alias("log_return"))


def compute_rolling_volatility(prices: DataFrame, window_hours: int = 24) -> DataFrame:
    """Compute hourly returns with their count and sample standard deviation over a trailing time window."""
    time_window = Window.partitionBy("base_currency").orderBy(
        F.unix_micros("hour_start")
    )
    rolling_window = time_window.rangeBetween(
        -to_micros((window_hours - 1) * HOUR), Window.currentRow
    )
    return compute_log_returns(prices).select(
        "*",
        F.count("log_return").over(rolling_window).alias("return_count"),
        F.stddev_samp("log_return").over(rolling_window).alias("volatility"),
    )


def compute_return_correlations(
    prices: DataFrame, min_common_hours: int = 24
) -> DataFrame:
    """Compute the correlation of hourly returns for each pair of currencies over their common hours."""
    returns = compute_log_returns(prices).where("log_return IS NOT NULL")
    matrix = compute_correlation_matrix(
        returns.toDF("series", "time", "value"), min_common_hours
    )
    return matrix.toDF("currency_a", "currency_b", "common_hours", "correlation")


def flag_trend_outliers(
    prices: DataFrame, alpha: float = 0.1, tolerance: float = 0.05
) -> DataFrame:
    """Add an exponentially smoothed rate and flag prices that deviate from its previous value beyond ``tolerance``."""
    trend = F.lag("smoothed").over(_hourly_window())
    is_outlier = F.abs(F.col("close_rate").cast("double") - trend) > tolerance * trend
    return with_exponential_smoothing(
        prices, ["base_currency"], "hour_start", "close_rate", alpha
    ).select(
        *prices.columns,
        F.col("smoothed").alias("smoothed_rate"),
        F.coalesce(is_outlier, F.lit(False)).alias("is_outlier")
    )


def daily_candles(staged_rates: DataFrame) -> DataFrame:
    """Aggregate candles to daily OHLCV per pair, keeping the highest-volume candle among duplicates."""
    key = ["base_currency", "quote_currency", "open_time"]
    dedup_order = (
        "volume DESC, close_rate DESC, open_rate DESC, high_rate DESC, low_rate DESC"
    )
    candles = first_per_key(filter_not_null(staged_rates, *key), key, dedup_order)

    def open_time_if_not_null(price_column: str) -> Column:
        return F.when(F.col(price_column).isNotNull(), F.col("open_time"))

    return candles.groupBy(
        "base_currency", "quote_currency", F.to_date("open_time").alias("candle_date")
    ).agg(
        F.min_by("open_rate", open_time_if_not_null("open_rate")).alias("open_rate"),
        F.max("high_rate").alias("high_rate"),
        F.min("low_rate").alias("low_rate"),
        F.max_by("close_rate", open_time_if_not_null("close_rate")).alias("close_rate"),
        F.sum("volume").alias("volume"),
        F.count("*").alias("candle_count"),
    )
