"""Streaming jobs over landed transaction files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import sum_or_zero
from tallyhouse.functions.times import hour_of
from tallyhouse.models.fact import (
    select_fact_columns,
    deduplicate_fact_rows,
    with_kyc_level,
    with_candidate_usd_values,
)
from tallyhouse.models.selection import filter_not_null, drop_exact_duplicates
from tallyhouse.models.staging import clean
from tallyhouse.operators.joins import null_safe_semi_join
from tallyhouse.quality.audits import find_missing_fields
from tallyhouse.quality.suite import REQUIRED_COLUMNS
from tallyhouse.session import run_concurrently
from tallyhouse.settings import COMPLETED
from tallyhouse.sources.schemas import TRANSACTION_COLUMNS, TRANSACTIONS_SCHEMA
from tallyhouse.storage.dates import collect_distinct_dates
from tallyhouse.storage.warehouse import LIVE, QUARANTINE
from tallyhouse.streaming.job import MicroBatch, StreamJob


class TransactionIngest(StreamJob):
    """Ingest cleaned transactions, dropping exact duplicates and quarantining rows missing a required field."""

    name = "transactions"
    source = "raw_transactions"
    partition_by, dated_by = "transaction_date", "created_at"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return clean(stream, TRANSACTIONS_SCHEMA)

    def apply(self, batch: MicroBatch) -> None:
        required_columns = REQUIRED_COLUMNS["stg_transactions"]
        quarantine_table = self.data.warehouse.table(QUARANTINE, "live_transactions")
        valid_df = drop_exact_duplicates(
            filter_not_null(batch.rows, *required_columns)
        ).withColumn("transaction_date", F.to_date("created_at"))
        run_concurrently(
            self.data.spark,
            lambda: batch.append(
                quarantine_table, find_missing_fields(batch.rows, required_columns)
            ),
            lambda: batch.append(
                self.table, batch.unseen(valid_df, self.table, TRANSACTION_COLUMNS)
            ),
        )


class FactEnrichment(StreamJob):
    """Maintain the transaction fact table, enriching it from static rates and KYC history.

    The stored and incoming rows for an id are deduplicated using the fact table's precedence rules.
    To support this, the table stores the start of each row's KYC version as an extra column.
    """

    name = "fct_transactions"
    source = "raw_transactions"
    key = ("txn_id",)
    track = "txn_id"
    partition_by, dated_by = "transaction_date", "created_at"
    hidden = ("kyc_valid_from",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return clean(stream, TRANSACTIONS_SCHEMA)

    def apply(self, batch: MicroBatch) -> None:
        rates_df, kyc_history_df = (
            self.data.stored(name).read()
            for name in ("int_usdt_rates", "int_user_kyc_history")
        )
        enriched_df = with_candidate_usd_values(
            with_kyc_level(batch.rows, kyc_history_df),
            rates_df,
            self.data.parameters.usdt,
        )
        candidates_df = batch.with_stored(
            select_fact_columns(enriched_df, "kyc_valid_from"), self.table, self.key
        )
        batch.upsert(self.table, deduplicate_fact_rows(candidates_df))


class HourlyPairVolume(StreamJob):
    """Aggregate transaction counts and completed amounts per hour and currency pair.

    Running totals are kept in Spark's state store, whose size grows with the number of hours and
    pairs, not with transaction volume. Each batch contains only the totals that changed.
    """

    name = "hourly_pair_volume"
    source = "raw_transactions"
    key = ("hour_start", "source_currency", "destination_currency")
    partition_by, dated_by = "day", "hour_start"
    hidden = ("day",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_completed = F.col("status") == COMPLETED
        transactions_df = filter_not_null(
            clean(stream, TRANSACTIONS_SCHEMA), "created_at"
        ).withColumn("hour_start", hour_of("created_at"))
        return transactions_df.groupBy(*self.key).agg(
            F.count("*").alias("transaction_count"),
            F.count_if(is_completed).alias("completed_count"),
            sum_or_zero(F.when(is_completed, F.col("source_amount"))).alias(
                "source_total"
            ),
            sum_or_zero(F.when(is_completed, F.col("destination_amount"))).alias(
                "destination_total"
            ),
        )

    def apply(self, batch: MicroBatch) -> None:
        batch.upsert(self.table, batch.rows.withColumn("day", F.to_date("hour_start")))


class VelocityAlerts(StreamJob):
    """Emit an alert for each user and sliding window with at least ``min_transactions`` distinct transactions.

    Earlier transactions are kept in a narrow, date-partitioned log table. Each batch recounts the
    windows it affects; counts only increase, so an alert may be updated but is never retracted.
    """

    name = "velocity_alerts"
    source = "raw_transactions"
    key = ("user_id", "period_start")
    partition_by, dated_by = "day", "created_at"
    hidden = ("day",)

    period, slide = "10 minutes", "5 minutes"
    min_transactions = 5

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            clean(stream, TRANSACTIONS_SCHEMA)
            .select("user_id", "txn_id", "created_at")
            .dropna()
        )

    def apply(self, batch: MicroBatch) -> None:
        log_table = self.data.warehouse.table(
            LIVE, "velocity_log", partition_by="transaction_date"
        )
        windowed_df = self._by_period(batch.rows)
        affected_keys_df = windowed_df.select(*self.key).distinct()
        # A window that spans midnight can cover a date for which the batch has no rows.
        batch = batch.on_dates(
            collect_distinct_dates(
                windowed_df.selectExpr(
                    "explode(array(period_start, period_end)) bound"
                ),
                "bound",
            )
        )
        if log_table.exists():
            windowed_df = windowed_df.union(
                null_safe_semi_join(
                    self._by_period(log_table.read_dates(batch.dates)),
                    affected_keys_df,
                    self.key,
                )
            )
        counts_df = windowed_df.groupBy(*self.key, "period_end").agg(
            F.count_distinct("txn_id").alias("transaction_count"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
        alerts_df = counts_df.where(F.col("transaction_count") >= self.min_transactions)
        # Counting distinct ids makes a replay safe even if the batch's rows are already in the log.
        run_concurrently(
            self.data.spark,
            lambda: batch.upsert(
                self.table,
                alerts_df.withColumn("day", F.to_date("period_start")),
                affected_keys_df,
            ),
            lambda: batch.append(
                log_table,
                batch.rows.withColumn("transaction_date", F.to_date("created_at")),
            ),
        )

    def _by_period(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "period", F.window("created_at", self.period, self.slide)
        ).selectExpr(
            "user_id",
            "period.start AS period_start",
            "period.end AS period_end",
            "txn_id",
            "created_at",
        )
