"""Volume, freshness and completeness monitors."""

import math
from collections import defaultdict
from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampType

from tallyhouse.functions.money import sum_or_zero
from tallyhouse.functions.times import HOUR, SECOND, elapsed_whole_units
from tallyhouse.models.selection import filter_not_null
from tallyhouse.operators.joins import fill_missing_dates, join_lookup
from tallyhouse.operators.ranking import first_per_key
from tallyhouse.operators.skew import key_hash, find_largest_groups
from tallyhouse.settings import TERMINAL_STATUSES, PENDING

# Multiples of the baseline above which daily volume is a spike, and below which it is a drop.
SPIKE_FACTOR, DROP_FACTOR = 1.5, 0.5

# Lower bounds of the age buckets for pending transactions: 0, 1 hour, 1 day, 1 week and 30 days.
AGE_BUCKET_HOURS = (0, 1, 24, 168, 720)

# Approximate cap on values per counting task, since each task holds its distinct values in memory.
VALUES_PER_TASK = 500_000
# Approximate sample size, and the number of occurrences in the sample above which a value is frequent.
_SAMPLED_ROWS, _COMMON_IN_SAMPLE = 20_000, 20
_CELL_COLUMNS = ("column_no", "value")


def profile_tables(tables: Mapping[str, DataFrame], run_time: datetime) -> DataFrame:
    """Compute row, null and exact distinct counts for every column, plus freshness lag for timestamp columns.

    Columns of the same type are unpivoted and counted together, so each shuffled row holds only a column
    index and a value. Frequent values are pre-aggregated map-side. The rest are first repartitioned, with
    the partition count scaled to the data volume, so per-task memory does not grow with table size.
    """
    columns = [(table, field) for table, df in tables.items() for field in df.schema]
    exprs_by_type: dict[DataType, dict[str, list[str]]] = defaultdict(
        lambda: defaultdict(list)
    )
    for col_index, (table, field) in enumerate(columns):
        exprs_by_type[field.dataType][table].append(
            f"struct({col_index} AS column_no, `{field.name}` AS value)"
        )

    row_counts = {table: df.count() for table, df in tables.items()}
    is_frequent = _frequent_value_predicate(
        tables, row_counts, [(table, field.name) for table, field in columns]
    )
    value_count_dfs = []
    for data_type, exprs_by_table in exprs_by_type.items():
        unpivoted_dfs = [
            tables[table].selectExpr(f"inline(array({', '.join(exprs)}))")
            for table, exprs in exprs_by_table.items()
        ]
        num_cells = sum(
            row_counts[table] * len(exprs) for table, exprs in exprs_by_table.items()
        )
        time_expr = "value" if data_type == TimestampType() else "timestamp(NULL)"
        counts_df = _count_column_values(
            reduce(DataFrame.union, unpivoted_dfs), num_cells, is_frequent
        )
        value_count_dfs.append(
            counts_df.selectExpr(
                "column_no",
                "count AS copies",
                "value IS NULL AS is_null",
                f"{time_expr} AS time",
            )
        )
    # Add one placeholder row per column so that columns of empty tables still appear in the result.
    placeholders_df = (
        value_count_dfs[0]
        .sparkSession.range(0, len(columns), 1, 1)
        .selectExpr("int(id)", "0", "true", "NULL")
    )

    name_structs = ", ".join(
        f"struct({table!r} AS table_name, {field.name!r} AS column_name)"
        for table, field in columns
    )
    metrics = {
        "row_count": F.sum("copies"),
        "null_count": F.sum(F.when(F.col("is_null"), F.col("copies"))),
        "distinct_count": F.count_if(~F.col("is_null")),
        "latest_time": F.max("time"),
        "lag_seconds": elapsed_whole_units(F.max("time"), F.lit(run_time), SECOND),
    }
    grouped_by_column = reduce(
        DataFrame.union, [*value_count_dfs, placeholders_df]
    ).groupBy("column_no")
    return (
        grouped_by_column.agg(*(metric.alias(name) for name, metric in metrics.items()))
        .withColumn("name", F.expr(f"array({name_structs})[column_no]"))
        .select("name.*", *metrics)
    )


def _frequent_value_predicate(
    tables: Mapping[str, DataFrame],
    row_counts: Mapping[str, int],
    columns: list[tuple[str, str]],
) -> str:
    """Build a SQL predicate matching each column's frequent values. Sampling only affects work distribution."""
    sample_dfs = []
    for table, df in tables.items():
        hash_exprs = [
            f"xxhash64({col_index}, `{name}`)"
            for col_index, (source_table, name) in enumerate(columns)
            if source_table == table
        ]
        sample_df = df.sample(
            _SAMPLED_ROWS / max(row_counts[table], _SAMPLED_ROWS), seed=0
        )
        sample_dfs.append(
            sample_df.selectExpr(f"explode(array({', '.join(hash_exprs)})) AS key_hash")
        )
    frequent_keys = find_largest_groups(
        reduce(DataFrame.union, sample_dfs).groupBy("key_hash"), _COMMON_IN_SAMPLE
    ).collect()
    return (
        f"{key_hash(_CELL_COLUMNS)} IN ({', '.join(str(row.key_hash) for row in frequent_keys)})"
        if frequent_keys
        else "false"
    )


def _count_column_values(cells_df: DataFrame, size: int, is_frequent: str) -> DataFrame:
    """Return the exact ``count`` of each (column, value) pair. ``size`` is the number of rows in ``cells_df``."""
    infrequent_df = cells_df.where(f"NOT {is_frequent}").repartition(
        max(1, math.ceil(size / VALUES_PER_TASK)), *_CELL_COLUMNS
    )
    return (
        cells_df.where(is_frequent)
        .groupBy(*_CELL_COLUMNS)
        .count()
        .union(infrequent_df.groupBy(*_CELL_COLUMNS).count())
    )


def reconcile_layers(
    staged_df: DataFrame, valued_df: DataFrame, fact_df: DataFrame
) -> DataFrame:
    """Return daily row counts and USD totals per layer, with rate join fan-out and rows dropped from the fact table."""
    transaction_date = F.to_date("created_at").alias("transaction_date")
    layer_dfs = [
        staged_df.select(
            transaction_date, F.lit("staged").alias("layer"), F.lit(None).alias("usd")
        ),
        valued_df.select(transaction_date, F.lit("valued"), "usd_value_estimated"),
        fact_df.select(transaction_date, F.lit("fact"), "usd_value_estimated"),
    ]
    row_counts = {
        layer: F.count_if(F.col("layer") == layer)
        for layer in ("staged", "valued", "fact")
    }
    usd_totals = {
        layer: sum_or_zero(F.when(F.col("layer") == layer, F.col("usd")))
        for layer in ("valued", "fact")
    }
    grouped_by_date = reduce(DataFrame.union, layer_dfs).groupBy("transaction_date")
    return grouped_by_date.agg(
        *(count.alias(f"{layer}_rows") for layer, count in row_counts.items()),
        (row_counts["valued"] - row_counts["staged"]).alias("rate_fan_out"),
        (row_counts["valued"] - row_counts["fact"]).alias("dropped_rows"),
        *(total.alias(f"{layer}_usd") for layer, total in usd_totals.items()),
    )


def summarize_pending_by_age(transactions: DataFrame, run_time: datetime) -> DataFrame:
    """Count and sum the transactions still pending at ``run_time``, by source currency and age bucket.

    Ids with a terminal status in any row are excluded. The rest are deduplicated, keeping the oldest row.
    """
    is_pending = (F.col("status") == PENDING) & (F.col("created_at") <= run_time)
    oldest_first = "created_at, source_currency DESC, source_amount DESC"
    pending_df = first_per_key(
        filter_not_null(transactions, "txn_id").where(is_pending),
        ["txn_id"],
        oldest_first,
    )
    # Nearly every id has a terminal status. Semi-join to the few pending ids first to keep the anti-join small.
    terminal_df = join_lookup(
        transactions.where(F.col("status").isin(*TERMINAL_STATUSES)),
        pending_df,
        ["txn_id"],
        "left_semi",
    )
    age_hours = elapsed_whole_units("created_at", F.lit(run_time), HOUR)
    age_bucket = F.greatest(
        *(F.when(age_hours >= hours, hours) for hours in AGE_BUCKET_HOURS)
    )
    return (
        pending_df.join(terminal_df.select("txn_id").distinct(), "txn_id", "left_anti")
        .groupBy("source_currency", age_bucket.alias("min_age_hours"))
        .agg(
            F.count("*").alias("pending_count"),
            sum_or_zero("source_amount").alias("pending_amount"),
            F.min("created_at").alias("oldest_created_at"),
        )
    )


def detect_volume_anomalies(transactions: DataFrame) -> DataFrame:
    """Compare daily row counts, including empty days, with the same weekday's median over the previous four weeks."""
    grouped_by_date = filter_not_null(transactions, "created_at").groupBy(
        F.to_date("created_at").alias("transaction_date")
    )
    daily_counts_df = fill_missing_dates(
        grouped_by_date.agg(F.count("*").alias("transaction_count")),
        "transaction_date",
        "transaction_count > 0",
    )

    weekday_window = (
        Window.partitionBy(F.dayofweek("transaction_date"))
        .orderBy("transaction_date")
        .rowsBetween(-4, -1)
    )
    prior_counts = F.sort_array(
        F.collect_list("transaction_count").over(weekday_window)
    )
    baseline = F.when(
        F.size("earlier") == 4, (F.get("earlier", 1) + F.get("earlier", 2)) / 2
    )
    volume_status = (
        F.when(baseline.isNull(), "no_baseline")
        .when(F.col("transaction_count") > SPIKE_FACTOR * baseline, "spike")
        .when(F.col("transaction_count") < DROP_FACTOR * baseline, "drop")
        .otherwise("normal")
    )
    return daily_counts_df.withColumn("earlier", prior_counts).select(
        "transaction_date",
        "transaction_count",
        baseline.alias("baseline"),
        volume_status.alias("verdict"),
    )
