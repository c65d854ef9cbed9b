"""Exponential smoothing using window sums instead of a row-by-row loop."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A weight this small has no effect at double precision, even if the values span sixty orders of magnitude.
_NEGLIGIBLE_WEIGHT = 1e-80


def with_exponential_smoothing(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, weight: float
) -> DataFrame:
    """Add ``smoothed``: ``weight * value + (1 - weight) * previous``, seeded with each series' first value.

    Unrolled, the recurrence is a running sum of values scaled by powers of ``1 - weight``. Those
    powers would underflow a double on a long series, so the sum restarts in blocks and each block
    carries over the previous block's last result. Blocks are long enough that the carry-over has a
    negligible effect on a block's own last result.

    Each series is processed by a single task, so its length must be bounded (e.g. an hourly series).
    """
    if not 0 < weight < 1:
        raise ValueError("the weight must lie strictly between 0 and 1")
    decay = 1 - weight
    block_length = math.ceil(math.log(_NEGLIGIBLE_WEIGHT) / math.log(decay))
    series_window = Window.partitionBy(*keys).orderBy(order_col)
    block_window = Window.partitionBy(
        *keys, F.floor(F.col("_index") / block_length)
    ).orderBy(order_col)

    offset = F.col("_index") % block_length
    weighted_value = F.when(F.col("_index") == 0, 1.0).otherwise(weight) * F.col(
        value_col
    ).cast("double")
    block_sum = F.pow(F.lit(decay), offset) * F.sum(
        weighted_value / F.pow(F.lit(decay), offset)
    ).over(block_window)
    block_end_value = F.when(offset == block_length - 1, F.col("_own"))
    carry_over = F.last(block_end_value, ignorenulls=True).over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.withColumn("_index", F.row_number().over(series_window) - 1)
        .withColumn("_own", block_sum)
        .withColumn(
            "smoothed",
            F.col("_own")
            + F.pow(F.lit(decay), offset + 1) * F.coalesce(carry_over, F.lit(0.0)),
        )
        .drop("_index", "_own")
    )
