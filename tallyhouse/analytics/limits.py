"""Check each user's trailing volume against the limit for their KYC level."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.analytics.volume import compute_trailing_volume
from tallyhouse.models.kyc_history import END_OF_TIME
from tallyhouse.models.selection import filter_not_null
from tallyhouse.operators.interval_join import join_valid_at
from tallyhouse.operators.ranking import first_per_key
from tallyhouse.storage.scratch import materialize


def resolve_effective_limits(limits: DataFrame) -> DataFrame:
    """Resolve each level's limits into non-overlapping periods, preferring the latest start, then the lowest limit.

    Resolving overlaps on the small limits table ensures that each transaction joins to at most one limit.
    """
    valid_limits = filter_not_null(limits, "kyc_level", "daily_limit_usd", "valid_from")
    periods = valid_limits.withColumn(
        "valid_to", F.expr(f"coalesce(valid_to, {END_OF_TIME})")
    ).distinct()
    boundaries = periods.select(
        "kyc_level", F.explode(F.array("valid_from", "valid_to")).alias("since")
    ).distinct()
    intervals = boundaries.withColumn(
        "until", F.lead("since").over(Window.partitionBy("kyc_level").orderBy("since"))
    )
    candidate_limits = join_valid_at(intervals, periods, "kyc_level", "since")
    effective_limits = first_per_key(
        candidate_limits, ["kyc_level", "since"], "valid_from DESC, daily_limit_usd"
    )
    return effective_limits.selectExpr(
        "kyc_level", "daily_limit_usd", "since AS valid_from", "until AS valid_to"
    )


def find_limit_breaches(fact_df: DataFrame, limits: DataFrame) -> DataFrame:
    """Find completed transactions after which the user's 24-hour volume exceeds their KYC limit at that time.

    ``crosses_limit`` is true if the volume would be within the limit without this transaction.
    Transactions with no effective limit are never reported as breaches.
    """
    effective_limits = materialize(
        resolve_effective_limits(limits), "limits"
    ).withColumnRenamed("kyc_level", "historical_kyc_level")
    volume_with_limits = join_valid_at(
        compute_trailing_volume(fact_df),
        effective_limits,
        "historical_kyc_level",
        "created_at",
    )
    return volume_with_limits.where("trailing_usd > daily_limit_usd").selectExpr(
        "txn_id",
        "user_id",
        "created_at",
        "historical_kyc_level",
        "usd_value_estimated",
        "trailing_usd AS usd_24h",
        "daily_limit_usd",
        "trailing_usd - daily_limit_usd AS excess_usd",
        "trailing_usd - zeroifnull(usd_value_estimated) <= daily_limit_usd AS crosses_limit",
    )
