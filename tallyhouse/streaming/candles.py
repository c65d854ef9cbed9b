"""Streaming ingestion of landed candle responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.market import newest_readings, parse_candles
from tallyhouse.streaming.job import MicroBatch, StreamJob


class CandleIngest(StreamJob):
    """Upsert the latest candle per symbol and hour. Malformed responses are skipped without failing the stream."""

    name = "candles"
    source = "candle_pages"
    key = ("symbol", "open_time")
    partition_by = dated_by = "open_date"
    hidden = ("candle_no", "open_date")

    def prepare(self, stream: DataFrame) -> DataFrame:
        ohlcv_columns = ["open", "high", "low", "close", "volume"]
        candles_df = parse_candles(stream).select(
            *self.key, *ohlcv_columns, "page_id", "fetched_at", "candle_no"
        )
        # Out-of-range timestamps are null but still need a partition.
        return candles_df.withColumn(
            "open_date", F.expr("coalesce(to_date(open_time), DATE '1970-01-01')")
        )

    def apply(self, batch: MicroBatch) -> None:
        batch.upsert(
            self.table,
            newest_readings(
                batch.with_stored(batch.rows, self.table, self.key), self.key
            ),
        )
