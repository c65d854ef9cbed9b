"""The transaction fact table: one row per transaction, with its USD value and point-in-time KYC level."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import MIN_OVERFLOW_RATE
from tallyhouse.models.valuation import VALUED_COLUMNS, value_in_usd
from tallyhouse.operators.interval_join import join_valid_at
from tallyhouse.operators.ranking import first_per_key
from tallyhouse.operators.sieve import (
    build_duplicate_key_bloom_filter,
    split_by_bloom_filter,
)
from tallyhouse.settings import USDT
from tallyhouse.storage.parquet import rebalance_by_date
from tallyhouse.storage.scratch import materialize

_DATE_EXPR = "to_date(created_at)"
# Calendar columns of the fact table, all in UTC.
_CALENDAR_EXPRS = {
    "transaction_date": _DATE_EXPR,
    **{
        f"transaction_{part}": f"{part}({_DATE_EXPR})"
        for part in ("year", "month", "quarter")
    },
    **{
        f"transaction_{period}_start": f"timestamp(trunc({_DATE_EXPR}, '{period}'))"
        for period in ("month", "quarter")
    },
}


def transaction_fact(valued: DataFrame, history: DataFrame) -> DataFrame:
    """Build the fact table from USD-valued transactions and the KYC history.

    Transactions with no known KYC level at transaction time are excluded;
    ``tallyhouse.quality.audits.find_fact_exclusions`` lists them.
    """
    return select_fact_columns(deduplicate_fact_rows(with_kyc_level(valued, history)))


def build_fact_from_staging(
    transactions: DataFrame, rates: DataFrame, history: DataFrame, usdt: str = USDT
) -> DataFrame:
    """Build the fact table directly from staged transactions, skipping the intermediate USD-valued table."""
    return select_fact_columns(
        deduplicate_fact_rows(
            with_candidate_usd_values(
                with_kyc_level(transactions, history), rates, usdt
            )
        )
    )


def build_fact_partitioned_by_date(valued: DataFrame, history: DataFrame) -> DataFrame:
    """Build the fact table partitioned by date for writing. A user's versions must not overlap (see ``kyc_history``).

    With no overlaps, an ID with a single row needs no deduplication: it is shuffled once, by date, and joined
    to its KYC level in that partition. Only duplicate IDs are first shuffled by user and by ID.
    """
    bloom_filter = materialize(
        build_duplicate_key_bloom_filter(valued, ["txn_id"]), "repeated-ids"
    )
    unique_df, duplicates_df = split_by_bloom_filter(valued, bloom_filter, ["txn_id"])
    deduplicated_df = rebalance_by_date(
        transaction_fact(duplicates_df, history), "transaction_date"
    )
    return select_fact_columns(
        with_kyc_level(unique_df, history, by_date=True)
    ).unionByName(deduplicated_df)


def with_kyc_level(
    transactions: DataFrame,
    history: DataFrame,
    how: str = "inner",
    by_date: bool = False,
) -> DataFrame:
    """Add the user's KYC level, version number and version start (``kyc_valid_from``) as of each transaction.

    Transactions without a level are dropped, or kept with nulls if ``how`` is ``left``. With ``by_date``,
    the result of an inner join is partitioned by date.
    """
    versions = history.where("kyc_level IS NOT NULL").drop("is_current")
    event_id = "txn_id" if by_date else None
    joined = join_valid_at(
        transactions, versions, "user_id", "created_at", how, event_id
    ).drop("valid_to")
    return joined.withColumnsRenamed(
        {"kyc_level": "historical_kyc_level", "valid_from": "kyc_valid_from"}
    )


def with_candidate_usd_values(
    transactions: DataFrame, rates: DataFrame, usdt: str = USDT
) -> DataFrame:
    """Apply ``value_in_usd``, limiting join fan-out by pruning rates that deduplication would never select.

    The fact table keeps the smallest value, which comes from an hour's minimum or maximum rate no matter
    how many rates that hour has. Only rates large enough to overflow must be evaluated individually.
    """
    rate_col = "effective_usdt_rate"
    overflow_key = F.expr(
        f"CASE WHEN abs({rate_col}) >= {MIN_OVERFLOW_RATE} THEN {rate_col} END"
    )
    candidate_rates = (
        rates.groupBy("hour_start", "base_currency", overflow_key)
        .agg(
            F.expr(
                f"array_distinct(array(min({rate_col}), max({rate_col}))) AS extremes"
            )
        )
        .selectExpr("hour_start", "base_currency", f"explode(extremes) AS {rate_col}")
    )
    return value_in_usd(transactions, candidate_rates, usdt)


def deduplicate_fact_rows(
    candidates: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Keep one row per ``txn_id`` and ``within`` columns, preferring the latest KYC version, then the smallest values.

    The ordering is total, so the result is deterministic regardless of input order or batching.
    ``candidates`` may omit columns that are not needed to break ties.
    """
    directions = {"kyc_valid_from": "DESC"} | dict.fromkeys(
        VALUED_COLUMNS[1:], "ASC NULLS LAST"
    )
    order_by = ", ".join(
        f"{name} {direction}"
        for name, direction in directions.items()
        if name in candidates.columns
    )
    return first_per_key(candidates, ["txn_id", *within], order_by)


def select_fact_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Project USD-valued rows with a KYC level onto the fact table schema, followed by ``extra_columns``."""
    calendar_exprs = [f"{expr} AS {name}" for name, expr in _CALENDAR_EXPRS.items()]
    return df.selectExpr(
        *VALUED_COLUMNS,
        "historical_kyc_level",
        "kyc_version",
        *calendar_exprs,
        *extra_columns,
    )
