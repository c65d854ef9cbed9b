"""UTC date and timestamp expressions."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def interval(duration: timedelta) -> Column:
    """Return an interval literal that can be added to a timestamp."""
    return F.expr(f"INTERVAL {to_micros(duration)} MICROSECONDS")


def floor_time(timestamp: Column | str, step: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``step`` since the Unix epoch."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, to_micros(step)))


def hour_of(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return floor_time(timestamp, HOUR)


def is_on_the_hour(timestamp: Column | str) -> Column:
    """Check whether ``timestamp`` falls exactly on an hour boundary."""
    return F.unix_micros(timestamp) % to_micros(HOUR) == 0


def month_of(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(timestamp), "month")


def calendar_periods(date_col: str, grains: Sequence[str]) -> Column:
    """Explode a date into one row of ``grain`` and ``period_start`` per requested grain.

    Supported grains are ``day``, ``month``, ``quarter``, ``year`` and ``all``. For ``all``, the start is null.
    """
    period_starts = {"day": F.col(date_col), "all": F.lit(None).cast("date")}
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            period_starts.get(grain, F.trunc(date_col, grain)).alias("period_start"),
        )
        for grain in grains
    ]
    return F.inline(F.array(*periods))


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the time from ``start`` to ``end`` in fractional units."""
    return (F.unix_micros(end) - F.unix_micros(start)) / to_micros(unit)


def elapsed_whole_units(
    start: Column | str, end: Column | str, unit: timedelta
) -> Column:
    """Return the time from ``start`` to ``end`` in whole units, using integer floor division."""
    elapsed_micros = F.unix_micros(end) - F.unix_micros(start)
    return F.call_function(
        "div",
        elapsed_micros - F.pmod(elapsed_micros, to_micros(unit)),
        F.lit(to_micros(unit)),
    )
