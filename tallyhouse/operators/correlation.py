"""Tiled computation of the correlation matrix for many time series."""

from collections.abc import Callable
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.times import DAY, floor_time

_MOMENTS_SCHEMA = """first string, second string, n bigint, mean_x double, mean_y double, xx double, yy double, xy double,
    min_x double, max_x double, min_y double, max_y double"""

# Differences within this tolerance, scaled by 1 + abs(value), are treated as floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-15


def compute_correlation_matrix(
    observations: DataFrame,
    min_periods: int,
    series_per_band: int = 64,
    block: timedelta = 30 * DAY,
) -> DataFrame:
    """Compute the Pearson correlation of each pair of series over their shared timestamps.

    ``observations`` holds at most one non-null ``value`` per ``series`` and ``time``. Returns ``first``,
    ``second`` (ordered by code point), the number of ``common`` timestamps and the ``correlation``, which
    is null if either series is constant over them, within rounding error. Pairs with fewer than
    ``min_periods`` shared timestamps are dropped.

    A self-join on time would produce a row per pair and timestamp. Instead, series are hashed into
    bands and time is split into blocks. Each tile (one block of two bands) is pivoted into a small
    dense matrix to compute pairwise moments, which Spark then merges across blocks.
    """
    num_bands = observations.agg(
        F.ceil(F.count_distinct("series") / series_per_band)
    ).scalar()
    tiles = (
        observations.withColumn("bands", num_bands)
        .withColumn("band", F.pmod(F.xxhash64("series"), "bands"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("bands") - 1)))
        .withColumns(
            {"low": F.least("band", "partner"), "high": F.greatest("band", "partner")}
        )
        .select(
            "low",
            "high",
            floor_time("time", block).alias("block"),
            "band",
            "series",
            "time",
            "value",
        )
        .groupBy("low", "high", "block")
    )
    return _merge_moments(
        tiles.applyInPandas(_make_tile_moments_udf(), _MOMENTS_SCHEMA)
    ).where(F.col("common") >= min_periods)


def _make_tile_moments_udf() -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build the per-tile UDF. Nested functions are pickled by value, so executors do not need this library."""

    def compute_moments(tile: pd.DataFrame) -> pd.DataFrame:
        pivoted = tile.pivot(index="time", columns="series", values="value")
        matrix = pivoted.to_numpy()
        present = pivoted.notna().to_numpy()
        bands = tile.groupby("series")["band"].first().to_numpy()
        pair_mask = (tile["low"].iat[0] == tile["high"].iat[0]) | (
            bands[:, None] != bands
        )
        first_idx, second_idx = np.nonzero(
            np.triu(pair_mask & (present.T @ present), k=1)
        )

        both_present = present[:, first_idx] & present[:, second_idx]
        result = {
            "first": pivoted.columns[first_idx],
            "second": pivoted.columns[second_idx],
            "n": both_present.sum(0),
        }
        deviations = {}
        for axis, indices in (("x", first_idx), ("y", second_idx)):
            values = np.where(both_present, matrix[:, indices], np.nan)
            mean = np.nanmean(values, 0)
            result |= {
                f"mean_{axis}": mean,
                f"min_{axis}": np.nanmin(values, 0),
                f"max_{axis}": np.nanmax(values, 0),
            }
            deviations[axis] = values - mean
        result |= {
            a + b: np.nansum(deviations[a] * deviations[b], 0)
            for a, b in ("xx", "yy", "xy")
        }
        return pd.DataFrame(result)

    return compute_moments


def _merge_moments(moments: DataFrame) -> DataFrame:
    """Merge per-block moments into correlations, recentering on each pair's overall means for numerical stability."""
    pair_window = Window.partitionBy("first", "second")
    means = {
        axis: F.sum(F.col("n") * F.col(f"mean_{axis}")).over(pair_window)
        / F.sum("n").over(pair_window)
        for axis in "xy"
    }
    shifted = moments.withColumns(
        {f"shift_{axis}": F.col(f"mean_{axis}") - mean for axis, mean in means.items()}
    )
    xx, yy, xy = (
        f"sum({a}{b} + n * shift_{a} * shift_{b})" for a, b in ("xx", "yy", "xy")
    )
    both_vary = " AND ".join(
        f"max(max_{axis}) - min(min_{axis}) > {_ROUNDING_TOLERANCE} * (1 + abs(max(max_{axis})))"
        for axis in "xy"
    )
    correlation = f"CASE WHEN {both_vary} THEN greatest(-1, least(1, {xy} / sqrt({xx} * {yy}))) END"
    return shifted.groupBy("first", "second").agg(
        F.sum("n").alias("common"), F.expr(correlation).alias("correlation")
    )
