"""Exact decimal arithmetic for amounts and USD values."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

AMOUNT = DecimalType(38, 10)
RATE = DecimalType(38, 27)
USD = DecimalType(38, 6)

# Multiplying an amount by a rate below this threshold cannot overflow the USD type.
MIN_OVERFLOW_RATE = 10 ** (AMOUNT.scale - USD.scale)


def to_usd(amount: Column | str, rate: Column | str) -> Column:
    """Multiply ``amount`` by ``rate``, rounding half away from zero to six decimal places. Return null on overflow."""
    return F.try_multiply(amount, rate).cast(USD)


def negate_amount(amount: Column) -> Column:
    """Negate an amount. Spark's unary minus keeps only 34 digits, so longer amounts are negated as strings."""
    negated_via_string = F.regexp_replace(
        F.concat(F.lit("-"), amount.cast("string")), "^--", ""
    ).cast(AMOUNT)
    return F.when(
        F.abs(amount) < Decimal(10) ** (34 - AMOUNT.scale), -amount
    ).otherwise(negated_via_string)


def subtract_amounts(minuend: Column, subtrahend: Column) -> Column:
    """Subtract two amounts, preserving all ten decimal places.

    In a 38-digit subtraction, Spark drops the tenth decimal place to make room for the carry. To avoid this,
    operands are cast to one less digit of precision, or subtracted as unscaled integers if they do not fit.
    """
    narrow_type = DecimalType(AMOUNT.precision - 1, AMOUNT.scale)
    unscaled_type = DecimalType(AMOUNT.precision, 0)
    number_format = F.lit(
        f"S{'0' * (AMOUNT.precision - AMOUNT.scale)}.{'0' * AMOUNT.scale}"
    )

    def to_unscaled(amount: Column) -> Column:
        return F.replace(F.to_char(amount, number_format), F.lit(".")).cast(
            unscaled_type
        )

    fallback = F.concat(
        (to_unscaled(minuend) - to_unscaled(subtrahend)).cast("string"),
        F.lit(f"E-{AMOUNT.scale}"),
    ).cast(AMOUNT)
    return F.coalesce(
        minuend.try_cast(narrow_type) - subtrahend.try_cast(narrow_type), fallback
    )


def sum_or_zero(column: Column | str) -> Column:
    """Sum the non-null values in a group, returning zero if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))
