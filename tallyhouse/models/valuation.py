"""The warehouse's USD valuation of transactions.

The marts multiply an amount by the *inverse* of the hourly USDT close: 100 coins at a close of 0.80
are valued at 125 USD. That is the established definition of ``usd_value_estimated``, and it is kept so
that figures match the reports already published. A build with ``rate_mode="direct"`` multiplies by
the close itself, as the reports in ``tallyhouse.analytics.pricing`` do.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import RATE, USD, to_usd
from tallyhouse.functions.times import hour_of
from tallyhouse.settings import USDT
from tallyhouse.sources.schemas import TRANSACTION_COLUMNS

# Possible values of ``usd_calculation_method``.
VIA_RATE = "calculated_via_rate"
DIRECT_USDT = "direct_usdt"
UNKNOWN = "unknown"

# Whether the effective rate is the inverse of the close, or the close itself.
RATE_MODES = INVERSE, DIRECT = "inverse", "direct"

VALUED_COLUMNS = [*TRANSACTION_COLUMNS, "usd_value_estimated", "usd_calculation_method"]


def usdt_rates(
    staged_rates: DataFrame, usdt: str = USDT, rate_mode: str = INVERSE
) -> DataFrame:
    """Return the close, its inverse and the effective conversion rate for each USDT-quoted candle.

    For a null or zero close, the effective rate is 1 in inverse mode and null in direct mode.
    """
    inverse_rate = F.try_divide(F.lit(1).cast("decimal(1,0)"), "close_rate")
    effective_rate = {
        INVERSE: F.coalesce(inverse_rate, F.lit(1)),
        DIRECT: F.nullifzero("close_rate").try_cast(RATE),
    }[rate_mode]
    return staged_rates.where(F.col("quote_currency") == usdt).select(
        F.col("open_time").alias("hour_start"),
        "base_currency",
        "close_rate",
        inverse_rate.alias("usdt_to_base_rate"),
        effective_rate.alias("effective_usdt_rate"),
    )


def usdt_amount(side: str, usdt: str = USDT) -> Column:
    """Return the ``source`` or ``destination`` amount as a USD value if that side is in USDT, otherwise null."""
    return F.when(F.col(f"{side}_currency") == usdt, F.col(f"{side}_amount").cast(USD))


def value_in_usd(
    transactions: DataFrame, rates: DataFrame, usdt: str = USDT
) -> DataFrame:
    """Add ``usd_value_estimated`` and ``usd_calculation_method`` to staged transactions.

    Uses the source side if its currency has a rate for the transaction's hour, otherwise the
    destination side. If the result is null, falls back to the face value of a side that is in USDT.
    Duplicate rates fan out into duplicate transactions, which the fact table deduplicates.
    """
    hourly_rates = rates.selectExpr(
        "hour_start", "base_currency", "effective_usdt_rate"
    )
    with_rates = transactions.withColumn("hour_start", hour_of("created_at"))
    for side in ("source", "destination"):
        join_keys = ["hour_start", f"{side}_currency"]
        with_rates = with_rates.join(
            hourly_rates.toDF(*join_keys, f"{side}_rate"), join_keys, "left"
        )

    amount = F.when(F.col("source_rate").isNotNull(), F.col("source_amount")).otherwise(
        F.col("destination_amount")
    )
    converted_value = to_usd(amount, F.coalesce("source_rate", "destination_rate"))
    face_value = F.when(
        F.col("source_currency") == usdt, usdt_amount("source", usdt)
    ).otherwise(usdt_amount("destination", usdt))
    method = (
        F.when(converted_value.isNotNull(), VIA_RATE)
        .when(face_value.isNotNull(), DIRECT_USDT)
        .otherwise(UNKNOWN)
    )
    return with_rates.select(
        *(name for name in transactions.columns if name != "loaded_at"),
        F.coalesce(converted_value, face_value).alias("usd_value_estimated"),
        method.alias("usd_calculation_method"),
    )
