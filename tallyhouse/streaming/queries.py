"""Named jobs that stream all available data into ``warehouse``, or into a temporary warehouse by default."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.dataset import Dataset
from tallyhouse.streaming.candles import CandleIngest
from tallyhouse.streaming.changes import SettlementTimes, TransactionState
from tallyhouse.streaming.transactions import (
    FactEnrichment,
    HourlyPairVolume,
    TransactionIngest,
    VelocityAlerts,
)
from tallyhouse.streaming.users import KycChangeAlerts

# Streaming jobs, keyed by output table name.
STREAM_JOBS = {
    job.name: job
    for job in (
        TransactionIngest,
        FactEnrichment,
        HourlyPairVolume,
        VelocityAlerts,
        TransactionState,
        SettlementTimes,
        KycChangeAlerts,
        CandleIngest,
    )
}


def stream_transaction_ingest(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Stream transactions into a clean table exactly once, quarantining incomplete rows."""
    return TransactionIngest(Dataset.for_job(spark, input_dir, warehouse)).catch_up()


def stream_fact_enrichment(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Stream transactions into the fact table, enriched with their USD value and point-in-time KYC level."""
    return FactEnrichment(Dataset.for_job(spark, input_dir, warehouse)).catch_up()


def stream_hourly_pair_volume(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Maintain hourly counts and completed amounts per currency pair as transactions stream in."""
    return HourlyPairVolume(Dataset.for_job(spark, input_dir, warehouse)).catch_up()


def stream_velocity_alerts(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Alert on users who make five or more transactions within ten minutes."""
    return VelocityAlerts(Dataset.for_job(spark, input_dir, warehouse)).catch_up()


def stream_transaction_state(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Maintain each transaction's latest state from the change feed."""
    return TransactionState(Dataset.for_job(spark, input_dir, warehouse)).catch_up()


def stream_settlement_times(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Match pending transactions in the change feed with their outcome within a day."""
    return SettlementTimes(Dataset.for_job(spark, input_dir, warehouse)).catch_up()


def stream_kyc_change_alerts(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Alert on KYC upgrades and downgrades as user exports stream in."""
    return KycChangeAlerts(Dataset.for_job(spark, input_dir, warehouse)).catch_up()


def stream_candle_ingest(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Parse candle responses as they land and keep the latest candle per symbol and hour."""
    return CandleIngest(Dataset.for_job(spark, input_dir, warehouse)).catch_up()
