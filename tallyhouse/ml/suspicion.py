"""Build a compliance review queue of users whose trading is anomalous for their KYC level."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import hour_of
from tallyhouse.models.snapshot import get_latest_profiles
from tallyhouse.operators.ranking import first_per_key, rank_values
from tallyhouse.settings import COMPLETED, FAILED
from tallyhouse.storage.scratch import materialize

# UTC hours before this one count as night.
_NIGHT_END_HOUR = 5
# Pseudocount added to ratio denominators, so a user's single failed or night transaction does not yield 100%.
_RATIO_SMOOTHING_PRIOR = 10

_METRIC_COLUMNS = [
    "transaction_count",
    "usd_volume",
    "largest_usd",
    "peak_hour_count",
    "failed_count",
    "night_count",
]


def _anomaly_features() -> dict[str, Column]:
    """Return the anomaly features, transformed to be roughly normally distributed within a peer group."""
    smoothed_count = F.col("transaction_count") + _RATIO_SMOOTHING_PRIOR
    return {
        "high_volume": F.log1p("usd_volume"),
        "large_transaction": F.log1p("largest_usd"),
        "burst": F.log("peak_hour_count"),
        "many_failures": F.col("failed_count") / smoothed_count,
        "night_trading": F.col("night_count") / smoothed_count,
    }


def compute_suspicion_scores(valued_fact: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row per trading user with ``score``, ``main_reason``, ``review_rank`` and activity metrics.

    ``valued_fact`` is the fact table with ``usd_value`` at market prices. A user's activity at each KYC
    level they held is compared with all users at that level, so an upgrade does not mask earlier
    activity. The score is the Euclidean norm of the user's positive feature z-scores, taken at the
    level where it is highest. Tied scores share a rank.
    """
    activity = materialize(_aggregate_user_activity(valued_fact), "activity")
    features = _anomaly_features()
    stats = {
        name: F.struct(F.avg(x).alias("mean"), F.stddev_pop(x).alias("spread"))
        for name, x in features.items()
    }
    peer_stats = activity.groupBy("kyc_level").agg(
        *(stat.alias(name) for name, stat in stats.items())
    )
    z_scores = {
        name: F.greatest(
            F.try_divide(feature - F.col(f"{name}.mean"), F.col(f"{name}.spread")),
            F.lit(0.0),
        )
        for name, feature in features.items()
    }
    score = F.round(F.sqrt(sum(z * z for z in z_scores.values())), 4)
    top_feature = F.greatest(
        *(
            F.struct(z.alias("excess"), F.lit(name).alias("name"))
            for name, z in z_scores.items()
        )
    )
    scored = activity.join(peer_stats, "kyc_level").select(
        *activity.columns,
        score.alias("score"),
        F.when(score > 0, top_feature["name"]).alias("main_reason"),
    )
    max_scores = materialize(
        first_per_key(scored, ["user_id"], "score DESC, kyc_level"), "scores"
    )
    ranks = rank_values(max_scores, [], "score").selectExpr(
        "score", "group_size - below - copies + 1 AS review_rank"
    )
    current_levels = get_latest_profiles(users).selectExpr(
        "user_id", "kyc_level AS current_kyc_level"
    )
    return (
        max_scores.join(ranks, "score")
        .join(current_levels, "user_id", "left")
        .select(
            "review_rank",
            "user_id",
            "score",
            "main_reason",
            "kyc_level",
            "current_kyc_level",
            *_METRIC_COLUMNS,
        )
    )


def _aggregate_user_activity(valued_fact: DataFrame) -> DataFrame:
    """Aggregate activity metrics per user and historical KYC level."""
    usd = F.when(
        F.col("status") == COMPLETED, F.abs(F.zeroifnull("usd_value"))
    ).otherwise(0)
    kyc_level = F.col("historical_kyc_level").alias("kyc_level")
    hour = hour_of("created_at").alias("hour")
    hourly_activity = valued_fact.groupBy("user_id", kyc_level, hour).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("status") == FAILED).alias("failed"),
        F.sum(usd).alias("usd"),
        F.max(usd).alias("largest"),
    )
    return hourly_activity.groupBy("user_id", "kyc_level").agg(
        F.sum("rows").alias("transaction_count"),
        F.sum("usd").alias("usd_volume"),
        F.max("largest").alias("largest_usd"),
        F.max("rows").alias("peak_hour_count"),
        F.sum("failed").alias("failed_count"),
        F.sum(
            F.when(F.hour("hour") < _NIGHT_END_HOUR, F.col("rows")).otherwise(0)
        ).alias("night_count"),
    )
