"""Fund flow reports: net flows, positions, cost basis and conversion chains."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import (
    AMOUNT,
    subtract_amounts,
    negate_amount,
    sum_or_zero,
)
from tallyhouse.functions.times import HOUR, interval, month_of
from tallyhouse.models.selection import (
    completed,
    filter_not_null,
    deduplicate_and_drop_conflicts,
    drop_exact_duplicates,
)
from tallyhouse.operators.forest import with_roots
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.timeline import (
    Timelines,
    earlier_max,
    last_known,
    overall_max,
    running_sum,
)
from tallyhouse.settings import USDT
from tallyhouse.storage.scratch import materialize

# Generator expression that explodes a trade into its payment and receipt legs.
_TRADE_LEGS_EXPR = """inline(array(
    struct(source_currency AS currency, source_amount AS amount, false AS is_receipt),
    struct(destination_currency AS currency, destination_amount AS amount, true AS is_receipt)))"""

# Columns that must be equal for a payment to match a receipt.
_MATCH_KEYS = ("user_id", "currency", "amount")


def _aggregate_net_flows(trades: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate ``bought``, ``sold`` and their difference ``net`` by currency and ``group_cols``."""
    is_receipt = F.col("is_receipt")
    amount = F.col("amount")
    bought = sum_or_zero(F.when(is_receipt, amount))
    sold = sum_or_zero(F.when(~is_receipt, amount))
    # Sum signed amounts, because subtracting two precision-38 sums would lose the tenth decimal place.
    net = F.sum(F.when(is_receipt, amount).otherwise(negate_amount(amount)))
    return (
        filter_not_null(
            drop_exact_duplicates(trades).selectExpr(
                "user_id", "created_at", _TRADE_LEGS_EXPR
            ),
            "currency",
            "amount",
        )
        .groupBy("currency", *group_cols)
        .agg(bought.alias("bought"), sold.alias("sold"), net.alias("net"))
    )


def compute_currency_net_flow(transactions: DataFrame) -> DataFrame:
    """Compute daily amounts bought and sold per currency, and the cumulative net flow."""
    trades = filter_not_null(completed(transactions), "created_at")
    daily_flows = _aggregate_net_flows(
        trades, F.to_date("created_at").alias("transaction_date")
    ).withColumnRenamed("net", "net_flow")
    currency_window = Window.partitionBy("currency").orderBy("transaction_date")
    return daily_flows.withColumn(
        "cumulative_net", F.sum("net_flow").over(currency_window)
    )


def compute_month_end_positions(transactions: DataFrame) -> DataFrame:
    """Compute month-end net positions per user and currency, through the last month with any trade."""
    trades = filter_not_null(completed(transactions), "user_id", "created_at")
    last_month = trades.agg(month_of(F.max("created_at"))).scalar()
    position_window = Window.partitionBy("user_id", "currency").orderBy("traded_in")
    traded_months = _aggregate_net_flows(
        trades, "user_id", month_of("created_at").alias("traded_in")
    ).select(
        "*",
        F.sum("net").over(position_window).alias("net_position"),
        F.coalesce(
            F.add_months(F.lead("traded_in").over(position_window), -1), last_month
        ).alias("held_through"),
    )
    months = F.sequence("traded_in", "held_through", F.expr("INTERVAL 1 MONTH"))
    net_change = F.when(
        F.col("month_start") == F.col("traded_in"), F.col("net")
    ).otherwise(0)
    return traded_months.withColumn("month_start", F.explode(months)).select(
        "user_id",
        "currency",
        "month_start",
        net_change.alias("net_change"),
        "net_position",
    )


def fifo_cost_basis(transactions: DataFrame, usdt: str = USDT) -> DataFrame:
    """Compute the FIFO cost basis and remaining holdings per user and currency traded against USDT.

    The unmatched quantity at any trade is the running maximum of the excess of sales over purchases,
    and lots are consumed oldest first up to the total matched quantity. Both are derived from
    running sums and maxima, so no lot queue is needed.
    """
    valid_transactions = filter_not_null(
        completed(transactions), "user_id", "created_at"
    )
    quantity = F.col("quantity")
    trades = _get_usdt_trades(drop_exact_duplicates(valid_transactions), usdt)
    order_by = ["created_at", "is_sale", "quantity", "usdt"]
    signed_trades = trades.withColumn(
        "outflow", F.when(F.col("is_sale"), quantity).otherwise(negate_amount(quantity))
    )
    return (
        Timelines.of(
            signed_trades,
            ["user_id", "currency"],
            order_by,
            like=_get_usdt_trades(valid_transactions, usdt),
        )
        .measure(
            excess=running_sum("outflow"), sold=running_sum("if(is_sale, quantity, 0)")
        )
        .measure(
            earlier_excess=earlier_max("excess"),
            peak_excess=overall_max("excess"),
            all_sold=overall_max("sold"),
        )
        .transform(_compute_cost_basis)
        .rows()
    )


def _compute_cost_basis(trades: DataFrame) -> DataFrame:
    """Aggregate trades with running totals into cost basis metrics per user and currency."""
    quantity = F.col("quantity")
    is_sale = F.col("is_sale")
    zero = F.lit(0).cast(AMOUNT)
    prior_unmatched = F.greatest("earlier_excess", zero)
    newly_unmatched = subtract_amounts(
        F.greatest("excess", prior_unmatched), prior_unmatched
    )
    # For a sale, the quantity with no matching lot; for a purchase, the quantity remaining after all sales.
    unmatched_quantity = F.when(is_sale, newly_unmatched).otherwise(
        F.least(F.greatest("held_so_far", zero), quantity)
    )
    matched_fraction = subtract_amounts(quantity, F.col("unused")).cast(
        "double"
    ) / quantity.cast("double")
    return (
        trades.withColumn("unmatched", F.greatest("peak_excess", zero))
        .withColumn("matched", subtract_amounts(F.col("all_sold"), F.col("unmatched")))
        .withColumn("sold_beyond", subtract_amounts(F.col("sold"), F.col("matched")))
        .withColumn(
            "held_so_far", subtract_amounts(F.col("sold_beyond"), F.col("excess"))
        )
        .withColumn("unused", unmatched_quantity)
        .withColumn("used_usdt", F.col("usdt").cast("double") * matched_fraction)
        .groupBy("user_id", "currency")
        .agg(
            F.max("matched").alias("matched_quantity"),
            F.max("unmatched").alias("unmatched_quantity"),
            F.max("held_so_far").alias("held_quantity"),
            sum_or_zero(F.when(is_sale, F.col("used_usdt"))).alias("proceeds_usdt"),
            sum_or_zero(F.when(~is_sale, F.col("used_usdt"))).alias("cost_usdt"),
        )
    )


def _get_usdt_trades(transactions: DataFrame, usdt: str) -> DataFrame:
    """Return trades with USDT on exactly one side, as a ``quantity`` of a ``currency`` bought or sold for ``usdt``."""
    is_sale = F.col("destination_currency") == usdt

    def select_by_direction(sale_col: str, purchase_col: str) -> Column:
        return F.when(is_sale, F.col(sale_col)).otherwise(F.col(purchase_col))

    valid_trades = transactions.where("source_amount > 0 AND destination_amount > 0")
    return valid_trades.where(is_sale != (F.col("source_currency") == usdt)).select(
        "user_id",
        select_by_direction("source_currency", "destination_currency").alias(
            "currency"
        ),
        "created_at",
        is_sale.alias("is_sale"),
        select_by_direction("source_amount", "destination_amount").alias("quantity"),
        select_by_direction("destination_amount", "source_amount").alias("usdt"),
    )


def conversion_chains(transactions: DataFrame, lookback: timedelta = HOUR) -> DataFrame:
    """Link each completed transaction to the parent that funded it, and add the chain's root, depth and size."""
    valid_transactions = filter_not_null(
        completed(transactions), "user_id", "created_at"
    )
    nodes = with_roots(
        materialize(_with_parent_trades(valid_transactions, lookback), "conversions"),
        "txn_id",
        "parent_txn_id",
    )
    descendant_counts = (
        nodes.where("depth > 0").groupBy("root").agg(F.count("*").alias("descendants"))
    )
    chain_exprs = [
        "root AS root_txn_id",
        "depth",
        "zeroifnull(descendants) + 1 AS chain_size",
    ]
    return join_lookup(nodes, descendant_counts, ["root"]).selectExpr(
        "txn_id", "user_id", "parent_txn_id", *chain_exprs
    )


def _with_parent_trades(trades: DataFrame, lookback: timedelta) -> DataFrame:
    """Return ``txn_id``, ``user_id`` and ``parent_txn_id`` for each trade.

    The parent is the latest earlier trade within ``lookback`` that received exactly what this one pays. To avoid a
    self-join, legs are ordered by time per user, currency and amount, and each payment matches the preceding receipt.
    """
    order_by = ["created_at", "is_receipt", F.desc("txn_id")]
    legs = Timelines.of(
        _explode_trade_legs(deduplicate_and_drop_conflicts(trades)),
        ["money_hash", *_MATCH_KEYS],
        order_by,
        like=_explode_trade_legs(trades),
    )
    matched_legs = legs.measure(
        receipt=last_known("if(is_receipt, txn_id, NULL)"),
        received_at=last_known("if(is_receipt, created_at, NULL)"),
    )
    parent_txn_id = F.when(
        F.col("received_at") >= F.col("created_at") - interval(lookback),
        F.col("receipt"),
    )
    return (
        matched_legs.rows()
        .where("NOT is_receipt")
        .select("txn_id", "user_id", parent_txn_id.alias("parent_txn_id"))
    )


def _explode_trade_legs(trades: DataFrame) -> DataFrame:
    """Explode trades into payment legs and non-null receipt legs. The hash avoids comparing amounts when sorting."""
    return (
        trades.selectExpr("txn_id", "user_id", "created_at", _TRADE_LEGS_EXPR)
        .where("NOT is_receipt OR (currency IS NOT NULL AND amount IS NOT NULL)")
        .withColumn("money_hash", F.xxhash64(*_MATCH_KEYS))
    )
