"""Apply erasure requests to every table in a warehouse.

Pseudonyms are registered first. From then on, all jobs mask those ids on read,
and a restarted erasure simply has fewer tables left to rewrite.
"""

import logging
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.catalog import MODELS
from tallyhouse.models.dataset import Dataset
from tallyhouse.operators.sieve import build_bloom_filter, split_by_bloom_filter
from tallyhouse.plans.measures import totals
from tallyhouse.privacy.pseudonyms import MASKINGS, PSEUDONYM_PREFIX, find_pii_column
from tallyhouse.session import run_concurrently
from tallyhouse.storage.dates import collect_distinct_dates
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.table import Table
from tallyhouse.storage.upsert import upsert
from tallyhouse.storage.warehouse import AUDIT

log = logging.getLogger(__name__)

# Request outcomes. A user is ``replaced``, not ``erased``, while files from earlier runs may still contain the id.
ERASED = "erased"
REPLACED = "replaced"
NOT_FOUND = "not_found"
NOT_DUE = "not_due"
INVALID = "invalid"

# In these tables, ids that differ by leading or trailing spaces are distinct users.
_TABLES_WITH_EXACT_IDS = (
    "snapshots.snapshot_users",
    "intermediate.int_user_kyc_history",
)


@dataclass(frozen=True)
class ErasureResult:
    """Each request's ``outcome``, and the superseded folders that a retention job must still remove."""

    outcomes: DataFrame
    leftovers: list[str]


def erase_users(data: Dataset, requests_df: DataFrame) -> ErasureResult:
    """Pseudonymize ids whose erasure was requested at or before the run time, and record each request's outcome.

    Only the tables, or date partitions, that contain such an id are rewritten. The job fails if the
    rewrite changes a row count or USD total. Otherwise it deletes the superseded folders written by
    this run. It does not own folders from earlier runs, so it only reports those.
    """
    is_due = F.col("requested_at") <= data.parameters.run_time
    requests_df = requests_df.distinct().select(
        "request_id", F.trim("user_id").alias("user_id"), is_due.alias("is_due")
    )
    data.pseudonyms.register(requests_df.where("is_due AND user_id IS NOT NULL"))

    tables = data.warehouse.stored_tables()
    before_dfs = {name: table.read() for name, table in tables.items()}
    pii_tables = {
        name: table
        for name, table in tables.items()
        if find_pii_column(before_dfs[name])
    }
    run_concurrently(
        data.spark,
        *(
            partial(_pseudonymize_ids, data, *table_entry)
            for table_entry in pii_tables.items()
        ),
    )
    after_dfs = {name: table.read() for name, table in tables.items()}
    old_totals, new_totals = run_concurrently(
        data.spark, totals(before_dfs).collect, totals(after_dfs).collect
    )
    if changed_tables := sorted(
        row.table_name for row in set(old_totals) - set(new_totals)
    ):
        raise RuntimeError(
            f"the erasure has changed the totals of {', '.join(changed_tables)}"
        )

    remaining_per_table = run_concurrently(
        data.spark,
        *(
            partial(_purge_superseded_folders, data, *table_entry)
            for table_entry in pii_tables.items()
        ),
    )
    if remaining_folders := sorted(
        folder for folders in remaining_per_table for folder in folders
    ):
        log.warning(
            "erased ids remain until these superseded folders are removed:\n%s",
            "\n".join(remaining_folders),
        )
    outcomes_table = data.warehouse.table(AUDIT, "erasure_outcomes", key=["request_id"])
    upsert(
        outcomes_table,
        _get_request_outcomes(
            data,
            requests_df,
            list(after_dfs.values()),
            REPLACED if remaining_folders else ERASED,
        ),
    )
    return ErasureResult(outcomes_table.read(), remaining_folders)


def summarize_rows_by_user(data: Dataset) -> DataFrame:
    """Return the ``erased`` flag, ``row_count`` and ``usd_total`` per user for each stored model with a ``user_id``."""
    model_dfs = {
        name: data.table(name).read() for name in MODELS if data.table(name).exists()
    }
    totals_df = totals(
        {name: df for name, df in model_dfs.items() if "user_id" in df.columns},
        "user_id",
    )
    joined_df = totals_df.join(
        data.pseudonyms.registered(), F.col("user_id") == F.col("pseudonym"), "left"
    )
    return joined_df.selectExpr(
        "table_name",
        "user_id",
        "pseudonym IS NOT NULL AS erased",
        "row_count",
        "usd_total",
    )


def _pseudonymize_ids(data: Dataset, name: str, table: Table) -> None:
    """Mask a table's erased ids, joining only Bloom filter matches to the registry. The filter stores no ids."""
    exact = name in _TABLES_WITH_EXACT_IDS
    progress = {MASKINGS: table.progress.get(MASKINGS, 0) + 1}
    stored_df, affected_dates = table.read(), None
    key_cols = [find_pii_column(stored_df)]
    bloom_filter = materialize(
        build_bloom_filter(
            data.pseudonyms.exposed(stored_df.select(key_cols).distinct(), exact),
            key_cols,
        ),
        "erasure-sieve",
    )
    if bloom_filter.isEmpty():
        return
    if table.partition_by:
        affected_dates = collect_distinct_dates(
            data.pseudonyms.exposed(
                split_by_bloom_filter(stored_df, bloom_filter, key_cols).caught, exact
            ),
            table.partition_by,
        )
        stored_df = table.read_dates(affected_dates)
    unmatched_df, candidates_df = split_by_bloom_filter(
        stored_df, bloom_filter, key_cols
    )
    table.rewrite(
        unmatched_df,
        data.pseudonyms.mask(candidates_df, exact),
        affected_dates,
        progress,
    )


def _purge_superseded_folders(data: Dataset, name: str, table: Table) -> list[str]:
    """Delete superseded folders written by this run; return the rest if any of them contains an erased id."""
    remaining_folders = [
        folder
        for folder in table.superseded_folders()
        if not table.folder.remove_if_own(folder)
    ]
    if not remaining_folders:
        return []
    reader = data.spark.read.schema(f"{find_pii_column(table.read())} string")
    unmasked_df = data.pseudonyms.exposed(
        reader.parquet(*remaining_folders, recursiveFileLookup=True),
        name in _TABLES_WITH_EXACT_IDS,
    )
    return [] if unmasked_df.isEmpty() else remaining_folders


def _get_request_outcomes(
    data: Dataset,
    requests_df: DataFrame,
    table_dfs: list[DataFrame],
    outcome_if_found: str,
) -> DataFrame:
    user_id_dfs = [
        df.select("user_id")
        for df in [requests_df.limit(0), *table_dfs]
        if "user_id" in df.columns
    ]
    masked_ids_df = (
        reduce(DataFrame.union, user_id_dfs)
        .toDF("pseudonym")
        .where(F.col("pseudonym").startswith(PSEUDONYM_PREFIX))
    )
    stored_pseudonyms_df = masked_ids_df.distinct().join(
        data.pseudonyms.registered(), "pseudonym"
    )
    outcome = (
        F.when(F.col("user_id").isNull() | F.col("is_due").isNull(), INVALID)
        .when(~F.col("is_due"), NOT_DUE)
        .when(F.col("pseudonym").isNull(), NOT_FOUND)
        .otherwise(outcome_if_found)
    )
    joined_df = requests_df.join(
        stored_pseudonyms_df,
        data.pseudonyms.of(F.col("user_id")) == F.col("pseudonym"),
        "left",
    )
    return joined_df.select("request_id", outcome.alias("outcome"))
