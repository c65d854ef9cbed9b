"""Market-price valuation of transactions, and coverage of the warehouse's own valuation.

``prices`` comes from ``tallyhouse.rates.series.get_hourly_prices``. It has one row per currency and
hour, so joins cannot fan out, and including the hour in the join key avoids skew on USDT.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import to_usd
from tallyhouse.functions.times import HOUR, hour_of, interval, month_of
from tallyhouse.models.selection import (
    completed,
    filter_not_null,
    drop_exact_duplicates,
)
from tallyhouse.models.valuation import DIRECT_USDT, UNKNOWN, VIA_RATE, usdt_amount
from tallyhouse.operators.joins import join_lookup
from tallyhouse.rates.series import forward_fill
from tallyhouse.settings import USDT

SIDES = ("source", "destination")


def _with_prices(
    transactions: DataFrame, prices: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the prices for each transaction's hour as ``source_*`` and ``destination_*`` columns."""
    price_cols = [
        name for name in prices.columns if name not in ("base_currency", "hour_start")
    ]
    priced_df = transactions.withColumn("hour_start", hour_of("created_at"))
    for side in SIDES:
        rename_map = {"base_currency": f"{side}_currency"} | {
            name: f"{side}_{name}" for name in price_cols
        }
        priced_df = join_lookup(
            priced_df,
            prices.withColumnsRenamed(rename_map),
            ["hour_start", f"{side}_currency"],
            how,
        )
    return priced_df


def value_at_market(
    transactions: DataFrame, prices: DataFrame, usdt: str = USDT
) -> DataFrame:
    """Add ``usd_value`` and ``method``, trying the source price, then the destination price, then a USDT amount."""
    candidates = {
        f"{side}_rate": to_usd(f"{side}_amount", f"{side}_close_rate") for side in SIDES
    }
    candidates[DIRECT_USDT] = F.coalesce(*(usdt_amount(side, usdt) for side in SIDES))
    methods = [
        F.when(value.isNotNull(), method) for method, value in candidates.items()
    ]
    return _with_prices(transactions, prices).select(
        *transactions.columns,
        F.coalesce(*candidates.values()).alias("usd_value"),
        F.coalesce(*methods, F.lit(UNKNOWN)).alias("method"),
    )


def value_at_last_known_price(
    transactions: DataFrame, prices: DataFrame, max_age_hours: int = 24
) -> DataFrame:
    """Add ``priced_currency``, ``rate_hour`` and ``usd_value`` using the latest close price as of the transaction.

    A close price becomes available at the end of its hour and is then valid for ``max_age_hours``.
    Prices are forward-filled over those hours first, which turns the as-of join into an equi-join.
    """
    filled_prices = forward_fill(prices, max_age_hours).select(
        "base_currency",
        (F.col("hour_start") + interval(HOUR)).alias("hour_start"),
        "close_rate",
        (F.col("hour_start") - F.col("age_hours") * interval(HOUR)).alias("rate_hour"),
    )
    min_rate_hour = F.col("created_at") - interval((max_age_hours + 1) * HOUR)
    valuations = [
        F.when(
            F.col(f"{side}_amount").isNotNull()
            & (F.col(f"{side}_rate_hour") >= min_rate_hour),
            F.struct(
                F.col(f"{side}_currency").alias("priced_currency"),
                F.col(f"{side}_rate_hour").alias("rate_hour"),
                to_usd(f"{side}_amount", f"{side}_close_rate").alias("usd_value"),
            ),
        )
        for side in SIDES
    ]
    priced_df = _with_prices(transactions, filled_prices).withColumn(
        "valuation", F.coalesce(*valuations)
    )
    return priced_df.select(*transactions.columns, "valuation.*")


def execution_spread(transactions: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the market value paid and received by users, and the payout ratio, per day and currency pair."""
    trades = completed(transactions).where(
        "source_amount > 0 AND destination_amount > 0 AND source_currency != destination_currency"
    )
    paid_usd, received_usd = (
        F.col(f"{side}_amount").cast("double") * F.col(f"{side}_close_rate")
        for side in SIDES
    )
    close_prices = prices.withColumn("close_rate", F.col("close_rate").cast("double"))
    return (
        _with_prices(drop_exact_duplicates(trades), close_prices, "inner")
        .groupBy(
            F.to_date("created_at").alias("transaction_date"),
            "source_currency",
            "destination_currency",
        )
        .agg(
            F.count("*").alias("trade_count"),
            F.sum(paid_usd).alias("paid_usd"),
            F.sum(received_usd).alias("received_usd"),
            (F.sum(received_usd) / F.sum(paid_usd)).alias("payout_ratio"),
            F.min(received_usd / paid_usd).alias("worst_ratio"),
        )
    )


def compute_market_value_gap(fact_df: DataFrame, prices: DataFrame) -> DataFrame:
    """Compare completed USD volume in the marts with its market value, per month and source currency.

    Only transactions with both values are compared. A transaction is misvalued if it deviates by more
    than 1% from its market value. The gap shows what switching to ``rate_mode="direct"`` would restate.
    """
    reported_usd = F.col("usd_value_estimated")
    market_usd = F.col("usd_value")
    comparable_df = filter_not_null(
        value_at_market(completed(fact_df), prices), "usd_value_estimated", "usd_value"
    )
    return comparable_df.groupBy(
        month_of("transaction_date").alias("month_start"), "source_currency"
    ).agg(
        F.count("*").alias("compared_transactions"),
        F.count_if(F.abs(reported_usd - market_usd) * 100 > F.abs(market_usd)).alias(
            "misvalued_transactions"
        ),
        F.sum(reported_usd).alias("reported_usd"),
        F.sum(market_usd).alias("market_usd"),
        (F.sum(reported_usd) - F.sum(market_usd)).alias("gap_usd"),
    )


def valuation_coverage(valued_df: DataFrame) -> DataFrame:
    """Count rows by the warehouse's valuation method, per month and currency pair."""
    methods_by_alias = {
        "via_rate_rows": VIA_RATE,
        "direct_usdt_rows": DIRECT_USDT,
        "unknown_rows": UNKNOWN,
    }
    method = F.col("usd_calculation_method")
    return valued_df.groupBy(
        month_of("created_at").alias("month_start"),
        "source_currency",
        "destination_currency",
    ).agg(
        F.count("*").alias("row_count"),
        *(
            F.count_if(method == value).alias(name)
            for name, value in methods_by_alias.items()
        ),
        (F.count_if(method != UNKNOWN) / F.count("*")).alias("valued_share"),
    )
