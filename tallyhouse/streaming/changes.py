"""Streaming jobs over the change feed, which redelivers messages and delivers them out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import DAY, SECOND, interval, elapsed_whole_units
from tallyhouse.incremental.change_feed import clean_changes
from tallyhouse.operators.joins import join_lookup
from tallyhouse.settings import TERMINAL_STATUSES, PENDING
from tallyhouse.sources.schemas import TRANSACTION_COLUMNS
from tallyhouse.storage.warehouse import LIVE
from tallyhouse.streaming.job import MicroBatch, StreamJob


class TransactionState(StreamJob):
    """Maintain each transaction's latest state, first arrival time and change count.

    Redelivered messages are deduplicated against a log of message ids. Each new message becomes a
    state row with a change count of one, and is merged with the other state rows for its transaction.
    """

    name = "transaction_state"
    source = "transaction_changes"
    key = ("txn_id",)
    track = "txn_id"
    partition_by = dated_by = "arrival_date"
    hidden = ("arrival_date",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return clean_changes(stream).where("txn_id IS NOT NULL")

    def apply(self, batch: MicroBatch) -> None:
        log_table = self.data.warehouse.table(
            LIVE, "transaction_state_log", partition_by="arrival_date"
        )
        new_messages_df = batch.unseen(batch.rows.distinct(), log_table, ["change_id"])
        states_df = new_messages_df.selectExpr(
            *TRANSACTION_COLUMNS,
            "change_id AS last_change_id",
            "arrived_at AS first_arrived_at",
            "arrived_at AS last_arrived_at",
            "1L AS change_count",
            "arrival_date",
        )
        state_struct = F.struct(
            "last_arrived_at",
            "last_change_id",
            "arrival_date",
            *TRANSACTION_COLUMNS[1:],
        )
        merged_df = (
            batch.with_stored(states_df, self.table, self.key)
            .groupBy("txn_id")
            .agg(
                F.max(state_struct).alias("latest"),
                F.min("first_arrived_at").alias("first_arrived_at"),
                F.sum("change_count").alias("change_count"),
            )
        )
        # Write the log last, so that a retry after a failure between the writes still treats these messages as new.
        batch.upsert(
            self.table, merged_df.select("*", "latest.*").select(states_df.columns)
        )
        batch.append(log_table, new_messages_df.select("change_id", "arrival_date"))


class SettlementTimes(StreamJob):
    """Match each pending transaction to its first terminal status within a day, or mark it as unsettled.

    A late message can shift the start of that window, so all relevant messages are kept in a narrow
    log table and each batch recomputes the matches for its own transaction ids.
    """

    name = "settlement_times"
    source = "transaction_changes"
    key = ("txn_id",)
    track, dated_by = "txn_id", "arrival_date"
    partition_by = "pending_date"
    hidden = ("pending_date",)

    deadline = DAY

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_relevant = F.col("txn_id").isNotNull() & F.col("status").isin(
            PENDING, *TERMINAL_STATUSES
        )
        messages_df = clean_changes(stream).where(is_relevant)
        return messages_df.select(
            "txn_id", "arrived_at", "change_id", "status", "arrival_date"
        )

    def apply(self, batch: MicroBatch) -> None:
        log_table = self.data.warehouse.table(
            LIVE, "settlement_log", partition_by="arrival_date"
        )
        batch.upsert(
            self.table, self._match(batch.with_stored(batch.rows, log_table, self.key))
        )
        batch.append(log_table, batch.rows)

    def _match(self, messages_df: DataFrame) -> DataFrame:
        is_pending = F.col("status") == PENDING
        pending_at = F.col("pending_at")
        first_pending_df = (
            messages_df.where(is_pending)
            .groupBy("txn_id")
            .agg(F.min("arrived_at").alias("pending_at"))
        )
        is_settlement = ~is_pending & F.col("arrived_at").between(
            pending_at, pending_at + interval(self.deadline)
        )
        return (
            join_lookup(messages_df, first_pending_df, ["txn_id"], "inner")
            .groupBy("txn_id", "pending_at")
            .agg(
                F.min(
                    F.when(is_settlement, F.struct("arrived_at", "change_id", "status"))
                ).alias("first")
            )
            .select(
                "txn_id",
                "pending_at",
                F.coalesce("first.status", F.lit("unsettled")).alias("outcome"),
                F.col("first.arrived_at").alias("settled_at"),
                elapsed_whole_units("pending_at", "first.arrived_at", SECOND).alias(
                    "wait_seconds"
                ),
                F.to_date("pending_at").alias("pending_date"),
            )
        )
