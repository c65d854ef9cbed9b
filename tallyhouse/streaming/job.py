"""Shared streaming infrastructure: reading landed files and writing each micro-batch exactly once.

Rows can arrive days late and must not be dropped, so there is no watermark that would let Spark
evict state. Each job therefore stores its rows in date-partitioned tables, and a batch reads and
rewrites only the partitions that may contain its keys. When the date cannot be derived from the
key, Spark's state store tracks the dates on which the key has appeared.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.models.dataset import Dataset
from tallyhouse.operators.joins import null_safe_semi_join, null_safe_anti_join
from tallyhouse.storage.dates import collect_distinct_dates
from tallyhouse.storage.table import Progress, Table
from tallyhouse.storage.upsert import upsert
from tallyhouse.storage.warehouse import LIVE


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's rows and affected partition dates, with writes that are idempotent on replay.

    The stream id and batch number are committed together with the rows, so the write is skipped
    for any table that has already committed this batch.
    """

    rows: DataFrame
    dates: list[date]
    stream_id: str
    number: int

    def on_dates(self, dates: list[date]) -> MicroBatch:
        """Return a copy of this batch that reads and writes the given date partitions."""
        return replace(self, dates=dates)

    def with_stored(
        self, rows: DataFrame, table: Table, keys: Sequence[str]
    ) -> DataFrame:
        """Union ``rows`` with the table's existing rows whose keys appear in this batch."""
        return (
            rows.unionByName(
                null_safe_semi_join(table.read_dates(self.dates), self.rows, keys)
            )
            if table.exists()
            else rows
        )

    def unseen(
        self, rows: DataFrame, log_table: Table, keys: Sequence[str]
    ) -> DataFrame:
        """Filter the batch's deduplicated ``rows`` to those whose keys are not in the log.

        The log is first filtered to the batch's keys, so a small batch never causes it to be shuffled.
        """
        return (
            null_safe_anti_join(
                rows,
                null_safe_semi_join(log_table.read_dates(self.dates), self.rows, keys),
                keys,
            )
            if log_table.exists()
            else rows
        )

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows to the table, unless it has already committed this batch."""
        if self._is_new_to(table):
            table.append(rows, self._progress())

    def upsert(
        self, table: Table, rows: DataFrame, instead_of: DataFrame | None = None
    ) -> None:
        """Idempotently replace all records for the batch's keys (or the keys in ``instead_of``) with ``rows``."""
        if self._is_new_to(table):
            replaced_keys_df = (
                self.rows.select(table.key) if instead_of is None else instead_of
            )
            upsert(table, rows, self.dates, self._progress(), replaced_keys_df)

    def _progress(self) -> Progress:
        return {"stream": self.stream_id, "batch": self.number}

    def _is_new_to(self, table: Table) -> bool:
        committed = table.progress
        # A stream that loses its checkpoint restarts at batch 0, so new batches would be mistaken for replays.
        if committed.get("stream", self.stream_id) != self.stream_id:
            raise RuntimeError(
                f"{table.folder.location} was written from another checkpoint than the present one"
            )
        return committed.get("batch", -1) < self.number


class StreamJob(ABC):
    """Stream the input table ``source`` into the table ``live.<name>``, resuming from its checkpoint.

    A batch's affected dates come from its ``dated_by`` column. If ``track`` names a column, they also
    include every date on which that column's values appeared before. ``hidden`` lists internal columns
    that are stored in the table but dropped from the result.
    """

    name: str
    source: str
    partition_by: str
    dated_by: str
    key: Sequence[str] = ()
    track: str | None = None
    hidden: Sequence[str] = ()

    def __init__(self, data: Dataset):
        self.data = data
        self.table = data.warehouse.table(LIVE, self.name, self.partition_by, self.key)

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``foreachBatch``."""

    @abstractmethod
    def apply(self, batch: MicroBatch) -> None:
        """Update the stored tables with a micro-batch of prepared rows."""

    def result(self) -> DataFrame:
        """Read the current output table, without its internal columns."""
        return self.table.read().drop(*self.hidden)

    def start(
        self, trigger_interval: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start the query. It runs every ``trigger_interval`` if given, or else processes available data and stops."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        stream = self.prepare(self.data.inputs.stream(self.source, files_per_batch))
        if self.track:
            # Hash collisions are harmless: the colliding keys just share one set of dates.
            key_dates_df = stream.groupBy(F.xxhash64(self.track)).agg(
                F.collect_set(F.to_date(self.dated_by)).alias("_dates")
            )
            stream = stream.unionByName(
                key_dates_df.select("_dates"), allowMissingColumns=True
            )
        return (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", self.table.folder.path("_checkpoint"))
            .foreachBatch(self._take)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, files_per_batch: int | None = None) -> DataFrame:
        """Process all files that have landed since the last run, and return the result."""
        self.start(files_per_batch=files_per_batch).awaitTermination()
        return self.result()

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        with _inherit_adaptive_execution(
            self.data.spark, batch_df.sparkSession
        ), cached(batch_df):
            if self.track:
                dates = collect_distinct_dates(
                    batch_df.selectExpr("explode(_dates) AS day"), "day"
                )
                rows = batch_df.where("_dates IS NULL").drop("_dates")
            else:
                dates, rows = collect_distinct_dates(batch_df, self.dated_by), batch_df
            stream_id = self.table.folder.read_json("_checkpoint/metadata")["id"]
            self.apply(
                MicroBatch(self.data.pseudonyms.mask(rows), dates, stream_id, batch_id)
            )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Spark recomputes any lost partitions from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def _inherit_adaptive_execution(
    job: SparkSession, stream: SparkSession
) -> Iterator[None]:
    """Temporarily apply the job's adaptive query execution (AQE) setting to the micro-batch session.

    Spark disables AQE for stateful streams. Without it, skewed partitions are not split and every
    task writes a file for every date.
    """
    config_key = "spark.sql.adaptive.enabled"
    original_value = stream.conf.get(config_key)
    stream.conf.set(config_key, job.conf.get(config_key))
    try:
        yield
    finally:
        stream.conf.set(config_key, original_value)
