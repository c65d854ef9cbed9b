"""Forecast daily transaction counts per source currency."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.selection import filter_not_null

# Weight of a day at the cutoff, before decay. Weights are integers with a minimum of 1.
_WEIGHT_SCALE = 10**9


def compute_daily_demand(transactions: DataFrame) -> DataFrame:
    """Count transactions as ``rows`` per ``source_currency`` and ``day``, omitting days with no transactions."""
    valid_df = filter_not_null(transactions, "source_currency", "created_at")
    return valid_df.groupBy(
        "source_currency", F.to_date("created_at").alias("day")
    ).agg(F.count("*").alias("rows"))


def forecast_demand(
    demand: DataFrame, cutoff: date, days: int = 28, half_life_days: float = 21
) -> DataFrame:
    """Return forecast and actual counts for ``days`` days from ``cutoff``, per currency seen before the cutoff.

    Most currencies are too thinly traded to show weekly seasonality, so the forecast is top-down:
    the exchange's median total for the weekday times the currency's mean daily share. This is robust
    to a single rally or outage. The forecast count is the median of a Poisson distribution with
    that mean, which minimizes expected absolute error. All days before the cutoff are used, with
    exponentially decaying weights that halve every ``half_life_days``.
    ``demand`` is read several times, so materialize it first.
    """
    history = demand.where(F.col("day") < cutoff)
    daily_totals = _compute_daily_totals(history, cutoff, half_life_days)
    weighted_trading_days = daily_totals.agg(
        F.sum(F.when(F.col("total") > 0, F.col("weight")))
    ).scalar()
    currency_shares = (
        history.join(daily_totals, "day", "left")
        .groupBy("source_currency")
        .agg(
            F.sum(F.col("rows") / F.col("total") * F.col("weight")).alias(
                "daily_shares"
            )
        )
        .withColumn("share", F.try_divide("daily_shares", weighted_trading_days))
    )
    by_weekday = daily_totals.groupBy(F.dayofweek("day").alias("weekday"))
    weekday_medians = by_weekday.agg(
        F.percentile("total", 0.5, F.col("weight")).alias("typical_total")
    )
    horizon = F.sequence(F.lit(cutoff), F.lit(cutoff + timedelta(days=days - 1)))
    expected_count = F.zeroifnull(F.col("share") * F.col("typical_total"))
    return (
        currency_shares.withColumn("day", F.explode(horizon))
        .withColumn("weekday", F.dayofweek("day"))
        .join(weekday_medians, "weekday", "left")
        .join(demand, ["source_currency", "day"], "left")
        .select(
            "source_currency",
            F.col("day").alias("forecast_date"),
            F.zeroifnull("rows").alias("actual_count"),
            _poisson_median(expected_count).alias("forecast_count"),
        )
    )


def _compute_daily_totals(
    history: DataFrame, cutoff: date, half_life_days: float
) -> DataFrame:
    """Return each day's ``total`` and ``weight`` before the cutoff, zero-filling gaps since the first trading day."""
    date_range = history.agg(
        F.sequence(F.min("day"), F.lit(cutoff - timedelta(days=1))).alias("days")
    )
    daily_totals = history.groupBy("day").agg(F.sum("rows").alias("total"))
    weight = F.ceil(
        _WEIGHT_SCALE * 0.5 ** (F.datediff(F.lit(cutoff), "day") / half_life_days)
    )
    date_spine = date_range.select(F.explode("days").alias("day")).withColumn(
        "weight", F.greatest(weight, F.lit(1))
    )
    return date_spine.join(daily_totals, "day", "left").fillna(0)


def _poisson_median(mean: Column) -> Column:
    """Return the standard closed-form approximation of the Poisson median, or 0 if the mean is at most 0.5."""
    return (
        F.when(mean > 0.5, F.floor(mean + 1 / 3 - 0.02 / mean))
        .otherwise(0)
        .cast("double")
    )
