"""USDT cross rates for currencies without a direct USDT pair, derived from other pairs in the same hour."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.rates.series import is_valid_candle
from tallyhouse.settings import USDT
from tallyhouse.storage.scratch import materialize


def cross_rate_paths(staged_rates_df: DataFrame, usdt: str = USDT) -> DataFrame:
    """Return the shortest path to USDT per hour and currency: its ``hops``, first hop and resulting price.

    Runs a breadth-first search from USDT over all hours at once, with one iteration per hop.
    Edges are bidirectional, so any visited neighbour of the frontier is in the current or previous
    level; earlier levels do not need to be checked again.
    """
    edges_df = materialize(
        _build_conversion_edges(staged_rates_df).where(F.col("currency") != usdt),
        "rate-links",
    )
    direct_edges_df = edges_df.where(F.col("via_currency") == usdt)
    level_dfs = [
        direct_edges_df.selectExpr(
            "hour_start", "currency", "1 AS hops", "via_currency", "worth AS usdt_price"
        )
    ]
    while not level_dfs[-1].isEmpty():
        frontier_df = level_dfs[-1].selectExpr(
            "hour_start", "currency AS via_currency", "usdt_price AS via_price"
        )
        next_level_df = (
            edges_df.join(frontier_df, ["hour_start", "via_currency"])
            .join(
                reduce(DataFrame.union, level_dfs[-2:]),
                ["hour_start", "currency"],
                "left_anti",
            )
            .groupBy("hour_start", "currency")
            .agg(
                F.lit(len(level_dfs) + 1).alias("hops"),
                F.min("via_currency").alias("via_currency"),
                F.min_by(F.col("worth") * F.col("via_price"), "via_currency").alias(
                    "usdt_price"
                ),
            )
        )
        level_dfs.append(materialize(next_level_df, "rate-paths"))
    return reduce(DataFrame.union, level_dfs)


def _build_conversion_edges(staged_rates_df: DataFrame) -> DataFrame:
    """Return hourly rates (``worth``) from ``currency`` to ``via_currency``, preferring direct over inverted quotes."""
    directions_expr = """inline(array(
        struct(base_currency AS currency, quote_currency AS via_currency, true AS is_base),
        struct(quote_currency AS currency, base_currency AS via_currency, false AS is_base)))"""
    quotes_df = staged_rates_df.where(
        is_valid_candle() & (F.col("base_currency") != F.col("quote_currency"))
    )
    close_rate = F.col("close_rate").cast("double")
    direct_rate = F.max(F.when(F.col("is_base"), close_rate))
    reverse_rate = F.max(F.when(~F.col("is_base"), close_rate))
    return (
        quotes_df.selectExpr("open_time AS hour_start", "close_rate", directions_expr)
        .groupBy("hour_start", "currency", "via_currency")
        .agg(F.coalesce(direct_rate, 1 / reverse_rate).alias("worth"))
    )
