"""Propagate changes in staged data to all stored downstream tables.

A *step* writes one type of change to its staging table or the snapshot, along with progress metadata,
and returns the ids of the transactions it may affect. USD values and KYC levels are recomputed only for
those transactions, and only the fact table's changed date partitions are rewritten and re-aggregated.
A Bloom filter selects the affected rows in each table, so the rest are never shuffled. Its few false
positives are the same in every table and are recomputed to the same values.

An interrupted job leaves tables intact but stale, and readers skip them. The next update detects
the stale tables and runs a full comparison against their expected contents.
"""

from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.catalog import MODELS
from tallyhouse.models.dataset import Dataset
from tallyhouse.models.fact import build_fact_from_staging, transaction_fact
from tallyhouse.models.marts import daily_volume, kyc_then_and_now, monthly_volume
from tallyhouse.models.valuation import value_in_usd
from tallyhouse.operators.joins import diff_rows
from tallyhouse.operators.sieve import (
    BloomFilterSplit,
    build_bloom_filter,
    split_by_bloom_filter,
)
from tallyhouse.plans.build import build_missing
from tallyhouse.session import run_concurrently
from tallyhouse.storage.dates import date_of, collect_distinct_dates
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.table import Progress
from tallyhouse.storage.upsert import upsert
from tallyhouse.storage.warehouse import MARTS

# Tables required for an update. Other tables are kept in sync only if they exist in the warehouse.
FACT_AND_SOURCES = (
    "stg_transactions",
    "stg_rates",
    "int_usdt_rates",
    "int_user_kyc_history",
    "fct_transactions",
)

# Returns the ``txn_id`` of every transaction the change may affect, or None if there was nothing to apply.
UpdateStep = Callable[[Dataset], DataFrame | None]

_ID, _USER = ["txn_id"], ["user_id"]


def update_warehouse(data: Dataset, *steps: UpdateStep) -> DataFrame:
    """Apply the steps, given in any order, and refresh all stored tables. Return the result of ``refresh_stale``."""
    build_missing(data, FACT_AND_SOURCES)
    was_in_sync = not any(map(data.is_stale, MODELS))
    affected_id_dfs = [ids_df for step in steps if (ids_df := step(data)) is not None]
    if not (was_in_sync and affected_id_dfs):
        return refresh_stale(data)
    return refresh_stale(data, reduce(DataFrame.union, affected_id_dfs))


def refresh_stale(
    data: Dataset, affected_ids_df: DataFrame | None = None
) -> DataFrame | None:
    """Refresh all stale tables and return the rows removed from or added to (``is_new``) the stored fact table.

    If given, ``affected_ids_df`` must include every id that has changed since all tables were last in sync.
    """
    bloom_filter = (
        None
        if affected_ids_df is None
        else materialize(build_bloom_filter(affected_ids_df, _ID), "affected-ids")
    )
    revalued_df = None
    for name in filter(
        data.is_stale, (model.name for model in MODELS.values() if model.layer != MARTS)
    ):
        if name == "int_transactions_with_usd":
            revalued_df = _refresh_values(data, bloom_filter)
        else:
            data.build(name)
    changes_df = _refresh_fact(data, bloom_filter, revalued_df)
    dates = (
        None
        if affected_ids_df is None
        else collect_distinct_dates(changes_df, "transaction_date")
    )
    calendar_mart_tasks = [
        partial(refresh, data, dates)
        for refresh in (_refresh_daily_mart, _refresh_monthly_mart)
    ]
    run_concurrently(
        data.spark,
        partial(_refresh_user_marts, data, bloom_filter),
        *calendar_mart_tasks,
    )
    return changes_df


def _refresh_values(data: Dataset, sieve: DataFrame | None) -> DataFrame | None:
    """Recompute USD values for the affected transactions and return those rows, or None after a full rebuild."""
    name = "int_transactions_with_usd"
    table = data.table(name)
    lineage = data.origin(name)
    if sieve is None or any(
        table.progress.get(setting) != lineage[setting]
        for setting in ("usdt", "rate_mode")
    ):
        data.build(name)
        return None
    staged_df = split_by_bloom_filter(data["stg_transactions"], sieve, _ID).caught
    revalued_df = materialize(
        value_in_usd(staged_df, data["int_usdt_rates"], data.parameters.usdt),
        "revalued",
    )
    table.replace(
        split_by_bloom_filter(table.read(), sieve, _ID).passed.unionByName(revalued_df),
        lineage,
    )
    return revalued_df


def _refresh_fact(
    data: Dataset, sieve: DataFrame | None, revalued_df: DataFrame | None
) -> DataFrame | None:
    fact_table = data.table("fct_transactions")
    if not data.is_stale("fct_transactions"):
        return (
            fact_table.read_dates([]).withColumn("is_new", F.lit(True))
            if fact_table.exists()
            else None
        )
    stored_df = fact_table.read()
    staged_df = data["stg_transactions"]
    history_df = data["int_user_kyc_history"]
    if sieve is not None:
        stored_df = split_by_bloom_filter(stored_df, sieve, _ID).caught
        staged_df = split_by_bloom_filter(staged_df, sieve, _ID).caught
    if revalued_df is None:
        recomputed_df = build_fact_from_staging(
            staged_df, data["int_usdt_rates"], history_df, data.parameters.usdt
        )
    else:
        recomputed_df = transaction_fact(revalued_df, history_df)
    changes_df = materialize(diff_rows(stored_df, recomputed_df), "fact-changes")
    dates = collect_distinct_dates(changes_df, "transaction_date")
    progress = _progress(data, "fct_transactions")
    upsert(
        fact_table,
        changes_df.where("is_new").drop("is_new"),
        dates,
        progress,
        instead_of=changes_df.select(fact_table.key),
    )
    return changes_df


def _refresh_user_marts(data: Dataset, sieve: DataFrame | None) -> None:
    """Rebuild the user dimension and rejoin only affected transactions and those of users whose KYC level changed."""
    name = "transactions_with_historical_kyc"
    dim_table = data.table("dim_users")
    previous_dim_df = dim_table.read() if dim_table.exists() else None
    if data.is_stale("dim_users"):
        data.build("dim_users")
    if not data.is_stale(name):
        return
    if sieve is None or previous_dim_df is None:
        data.build(name)
        return
    kyc_level_dfs = [
        users_df.select("user_id", "current_kyc_level")
        for users_df in (previous_dim_df, dim_table.read())
    ]
    changed_users_filter = materialize(
        build_bloom_filter(diff_rows(*kyc_level_dfs), _USER), "relevelled-users"
    )

    def split_affected_rows(df: DataFrame) -> BloomFilterSplit:
        id_split = split_by_bloom_filter(df, sieve, _ID)
        user_split = split_by_bloom_filter(id_split.passed, changed_users_filter, _USER)
        return BloomFilterSplit(
            user_split.passed, id_split.caught.union(user_split.caught)
        )

    mart = data.table(name)
    recomputed_df = kyc_then_and_now(
        split_affected_rows(data["fct_transactions"]).caught, dim_table.read()
    )
    mart.replace(
        split_affected_rows(mart.read()).passed.unionByName(recomputed_df),
        data.origin(name),
    )


def _refresh_daily_mart(data: Dataset, dates: list[date] | None) -> None:
    name = "agg_daily_transactions"
    if not data.is_stale(name):
        return
    mart = data.table(name)
    recomputed_df = daily_volume(data["fct_transactions"])
    if dates is None:
        dates = collect_distinct_dates(
            diff_rows(mart.read(), recomputed_df), "transaction_date"
        )
    mart.replace_dates(recomputed_df, dates, _progress(data, name))


def _refresh_monthly_mart(data: Dataset, dates: list[date] | None) -> None:
    name = "agg_monthly_volume"
    if not data.is_stale(name):
        return
    if dates is None:
        data.build(name)
        return
    mart = data.table(name)
    fact_table = data.table("fct_transactions")
    months = {day.replace(day=1) for day in dates}
    partition_dates = [
        day
        for day in map(date_of, fact_table.data_folders())
        if day.replace(day=1) in months
    ]
    unchanged_df = mart.read().where(~F.to_date("month").isin(months))
    mart.replace(
        unchanged_df.unionByName(
            monthly_volume(fact_table.read_dates(partition_dates))
        ),
        _progress(data, name),
    )


def _progress(data: Dataset, name: str) -> Progress:
    return data.origin(name) | {
        "batches": data.table("stg_transactions").progress.get("batches", {})
    }
