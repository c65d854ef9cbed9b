"""The streaming job over user exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import month_of
from tallyhouse.incremental.users import clean_extracts
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ranking import first_per_key
from tallyhouse.operators.timeline import Timelines, previous
from tallyhouse.storage.dates import collect_distinct_dates
from tallyhouse.storage.warehouse import LIVE
from tallyhouse.streaming.job import MicroBatch, StreamJob, cached


class KycChangeAlerts(StreamJob):
    """Emit an alert for each profile version whose KYC level differs from the previous version.

    Versions are deduplicated by keeping the earliest extract. A late version can fall between two
    others and invalidate an alert, so all alerts are recomputed for users with a new version. Users
    with no new version, which is nearly everyone in an export, are skipped.
    """

    name = "kyc_change_alerts"
    source = "user_extracts"
    key = ("user_id", "updated_at")
    track = "user_id"
    partition_by = dated_by = "month"
    hidden = ("month",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        extracts_df = clean_extracts(stream).selectExpr(
            "user_id", "updated_at", "extract_at AS seen_at", "kyc_level"
        )
        return extracts_df.dropna().withColumn("month", month_of("updated_at"))

    def apply(self, batch: MicroBatch) -> None:
        versions_table = self.data.warehouse.table(
            LIVE, "kyc_versions", self.partition_by, self.key
        )
        candidates_df = batch.with_stored(
            batch.rows.withColumn("batch", F.lit(batch.number)),
            versions_table,
            ["user_id"],
        )
        with cached(
            first_per_key(candidates_df, self.key, "seen_at, kyc_level DESC, batch")
        ) as versions_df:
            new_versions_df = versions_df.where(F.col("batch") == batch.number)
            user_ids_df = new_versions_df.select("user_id").distinct()
            affected_df = join_lookup(
                versions_df, user_ids_df, ["user_id"], "left_semi"
            )
            alerts_df = (
                with_kyc_change_direction(affected_df)
                .where("direction IS NOT NULL")
                .withColumn("month", month_of("updated_at"))
            )
            # Write the versions last, so that a retry after a failure between the writes still treats them as new.
            batch.on_dates(collect_distinct_dates(affected_df, "month")).upsert(
                self.table, alerts_df, instead_of=user_ids_df
            )
            batch.on_dates(collect_distinct_dates(new_versions_df, "month")).upsert(
                versions_table,
                new_versions_df,
                instead_of=new_versions_df.select(*self.key),
            )


def with_kyc_change_direction(versions_df: DataFrame) -> DataFrame:
    """Add the user's previous KYC level to each version and, if the level changed, the ``direction`` of the change."""
    timelines = Timelines.of(versions_df, ["user_id"], ["updated_at"]).measure(
        previous_level=previous("kyc_level")
    )
    level = F.col("kyc_level")
    previous_level = F.col("previous_level")
    direction = F.when(level > previous_level, "upgrade").when(
        level < previous_level, "downgrade"
    )
    return timelines.rows().select(
        "user_id",
        "updated_at",
        "seen_at",
        previous_level,
        level,
        direction.alias("direction"),
    )
