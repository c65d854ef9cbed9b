"""Reports on KYC level transitions and trading activity by level."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.activity import build_signup_cohorts
from tallyhouse.functions.money import sum_or_zero
from tallyhouse.functions.times import DAY, elapsed, interval, month_of
from tallyhouse.models.kyc_history import END_OF_TIME
from tallyhouse.models.selection import completed, filter_not_null
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ranking import exact_medians, first_per_key, top_n_per_key
from tallyhouse.operators.timeline import (
    Timelines,
    following,
    overall_max,
    row_number,
    previous,
    running_sum,
)
from tallyhouse.settings import KYC_LEVELS
from tallyhouse.storage.scratch import materialize


def build_level_periods(history: DataFrame) -> DataFrame:
    """Merge a user's consecutive versions with the same KYC level into one period. Null counts as its own level."""
    valid_history = history.where("user_id IS NOT NULL AND valid_from < valid_to")
    level_periods = (
        Timelines.of(
            valid_history.select("user_id", "kyc_level", "valid_from"),
            ["user_id"],
            ["valid_from"],
            like=history,
        )
        .measure(place=row_number(), previous_level=previous("kyc_level"))
        .measure(versions=overall_max("place"))
        .transform(lambda df: df.where("place = 1 OR NOT kyc_level <=> previous_level"))
        .measure(
            spell_no=row_number(),
            next_start=following("valid_from"),
            next_place=following("place"),
        )
    )
    return level_periods.rows().selectExpr(
        "user_id",
        "int(spell_no) AS spell_no",
        "kyc_level",
        "previous_level",
        "valid_from",
        f"coalesce(next_start, {END_OF_TIME}) AS valid_to",
        "coalesce(next_place, versions + 1) - place AS version_count",
    )


def build_transition_matrix(level_periods: DataFrame) -> DataFrame:
    """Count monthly transitions between non-null levels, with the exact median days spent at the previous level.

    ``level_periods`` is scanned several times, so materialize it first.
    """
    next_levels = level_periods.selectExpr(
        "user_id", "spell_no - 1 AS spell_no", "kyc_level AS to_level"
    )
    transitions = filter_not_null(
        level_periods.join(next_levels, ["user_id", "spell_no"]),
        "kyc_level",
        "to_level",
    ).select(
        month_of("valid_to").alias("month_start"),
        F.col("kyc_level").alias("from_level"),
        "to_level",
        "user_id",
        elapsed("valid_from", "valid_to", DAY).alias("days"),
    )
    group_cols = ["month_start", "from_level", "to_level"]
    counts = transitions.groupBy(group_cols).agg(
        F.count("*").alias("move_count"),
        F.count_distinct("user_id").alias("user_count"),
    )
    return counts.join(
        exact_medians(transitions, group_cols, "days").selectExpr(
            *group_cols, "median AS median_days"
        ),
        group_cols,
    )


def build_verification_funnel(users: DataFrame, history: DataFrame) -> DataFrame:
    """Count users per signup month who reached each level above the lowest, with the median days to reach it.

    Skipped levels count as reached; later downgrades and unknown levels are ignored. The duration is
    measured to the first snapshot that shows the level, so it is an upper bound.
    """
    user_cohorts, cohort_sizes = build_signup_cohorts(users)
    verified_history = history.where(
        F.col("kyc_level").isin(*KYC_LEVELS[1:])
        & (F.col("valid_from") < F.col("valid_to"))
    )
    reached_levels = (
        verified_history.withColumn(
            "kyc_level", F.explode(F.sequence(F.lit(KYC_LEVELS[1]), "kyc_level"))
        )
        .groupBy("user_id", "kyc_level")
        .agg(F.min("valid_from").alias("reached_at"))
    )
    group_cols = ["cohort_month", "kyc_level"]
    days_to_verify = F.greatest(elapsed("signed_up_at", "reached_at", DAY), F.lit(0.0))
    durations = materialize(
        reached_levels.join(user_cohorts, "user_id").select(
            *group_cols, days_to_verify.alias("days")
        ),
        "waits",
    )
    metric_exprs = [
        "group_size AS verified_users",
        "group_size / cohort_size AS verified_share",
        "median AS median_days",
    ]
    return (
        exact_medians(durations, group_cols, "days")
        .join(cohort_sizes, "cohort_month")
        .selectExpr(*group_cols, "cohort_size", *metric_exprs)
    )


def count_month_end_users(snapshots: DataFrame) -> DataFrame:
    """Count users per KYC level at the end of each month covered by the snapshot runs.

    Uses the snapshot's own validity columns, so users are excluded once deleted.
    """
    first_run_month = month_of(F.min("loaded_at"))
    last_run_month = month_of(F.max("loaded_at"))
    run_range = snapshots.agg(
        F.struct(first_run_month.alias("first"), last_run_month.alias("last"))
    )
    validity_ranges = (
        filter_not_null(snapshots, "user_id", "snapshot_valid_from")
        .withColumn("runs", run_range.scalar())
        .withColumn(
            "first_month", F.greatest(month_of("snapshot_valid_from"), "runs.first")
        )
        .withColumn(
            "last_month",
            F.least(F.add_months(month_of("snapshot_valid_to"), -1), "runs.last"),
        )
        .where("first_month <= last_month")
    )
    monthly_versions = validity_ranges.withColumn(
        "month", F.expr("explode(sequence(first_month, last_month, INTERVAL 1 MONTH))")
    )
    return (
        first_per_key(
            monthly_versions,
            ["user_id", "month"],
            "snapshot_valid_from DESC, loaded_at DESC, kyc_level DESC",
        )
        .groupBy(F.add_months("month", 1).cast("timestamp").alias("as_of"), "kyc_level")
        .agg(F.count("*").alias("user_count"))
    )


def compute_upgrade_impact(
    level_periods: DataFrame, fact_df: DataFrame, period: timedelta = 30 * DAY
) -> DataFrame:
    """Compute the user's completed transaction count and USD volume in the ``period`` before and after each upgrade.

    To avoid a range join between upgrades and transactions, the user's running totals are evaluated
    at three marker rows per upgrade. Each period's metrics are the difference between adjacent markers.
    Both inputs are scanned several times, so materialize them first.
    """
    upgrade_keys = ["user_id", "upgraded_at", "from_level", "to_level"]
    upgrades = level_periods.where("kyc_level > previous_level").selectExpr(
        "user_id",
        "valid_from AS upgraded_at",
        "previous_level AS from_level",
        "kyc_level AS to_level",
    )
    markers = upgrades.withColumn("mark", F.explode(F.lit([-1, 0, 1]))).withColumns(
        {
            "at": F.col("upgraded_at") + F.col("mark") * interval(period),
            "trades": F.lit(0),
        }
    )
    trades = join_lookup(
        completed(fact_df),
        upgrades.select("user_id").distinct(),
        ["user_id"],
        "left_semi",
    ).selectExpr(
        "user_id", "created_at AS at", "1 AS trades", "usd_value_estimated AS usd"
    )
    # Markers sort before trades with the same timestamp, so their totals include only strictly earlier trades.
    events = markers.unionByName(trades, allowMissingColumns=True)
    user_ids = fact_df.select("user_id").union(markers.select("user_id"))
    timelines = Timelines.of(events, ["user_id"], ["at", "trades"], like=user_ids)
    running_totals = timelines.measure(
        count_so_far=running_sum("trades"), usd_so_far=running_sum("usd")
    ).rows()

    def compute_delta(total_col: str, end_marker: int) -> Column:
        return sum_or_zero(
            F.expr(
                f"CASE mark WHEN {end_marker} THEN {total_col} WHEN {end_marker - 1} THEN -{total_col} END"
            )
        )

    metric_exprs = [
        compute_delta(f"{metric}_so_far", end_marker).alias(f"{metric}_{suffix}")
        for metric in ("count", "usd")
        for suffix, end_marker in (("before", 0), ("after", 1))
    ]
    return (
        running_totals.where("mark IS NOT NULL")
        .groupBy(upgrade_keys)
        .agg(*metric_exprs)
    )


def compute_volume_by_level(transactions_with_kyc: DataFrame) -> DataFrame:
    """Aggregate monthly volume by the user's KYC level at transaction time and their current level."""
    month = month_of("created_at").alias("month_start")
    return transactions_with_kyc.groupBy(
        month, "historical_kyc_level", "current_kyc_level"
    ).agg(
        F.count("*").alias("transaction_count"),
        F.count_distinct("user_id").alias("user_count"),
        sum_or_zero("usd_value_estimated").alias("total_usd_volume"),
    )


def draw_audit_sample(
    fact_df: DataFrame, seed: str = "audit-1:", sample_size: int = 25
) -> DataFrame:
    """Draw a stratified sample of ``sample_size`` completed transactions per month and level, with sampling weights.

    Selects the rows with the smallest SHA-256 of the seed concatenated with the transaction ID, so an
    auditor can reproduce the sample with any tool.
    """
    stratum_cols = ["month_start", "historical_kyc_level"]
    population = filter_not_null(completed(fact_df), "txn_id").withColumn(
        "month_start", month_of("created_at")
    )
    stratum_sizes = population.groupBy(stratum_cols).agg(
        F.count("*").alias("stratum_size")
    )
    hashed_df = population.withColumn(
        "draw", F.sha2(F.concat(F.lit(seed), "txn_id"), 256)
    )
    sample = top_n_per_key(
        hashed_df, stratum_cols, "draw, txn_id", sample_size, "draw_no"
    ).join(stratum_sizes, stratum_cols)
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(sample_size))
    return sample.select(
        "txn_id",
        *stratum_cols,
        "user_id",
        "created_at",
        "usd_value_estimated",
        "stratum_size",
        weight.alias("weight"),
    )
