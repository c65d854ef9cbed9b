"""Spark session configuration and concurrent job execution."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Required for correct results: dates and hours are UTC, and decimal products keep six decimal places.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.decimalOperations.allowPrecisionLoss": "true",
}

# These only affect performance, so values set by the cluster take precedence.
PREFERRED_SETTINGS = {
    # Unlike INT96, microsecond timestamps have the statistics needed for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Optimize skewed joins even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when every build-side partition fits this threshold.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    # A small mart spans hundreds of date partitions; avoid coalescing them into a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    # Let AQE coalesce shuffle partitions when caching a small batch.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A few compressed megabytes hold many rows; spread their row groups across idle cores.
    "spark.sql.files.openCostInBytes": "1MB",
    # A task that rewrites date partitions sorts its input, which needs about ten times the on-disk size.
    "spark.sql.files.maxPartitionBytes": "64MB",
    # Let stages that recur across batches reuse compiled code from the codegen cache.
    "spark.sql.codegen.useIdInClassName": "false",
    # Streaming state has one row per transaction id, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to an existing session and return it."""
    cores = str(spark.sparkContext.defaultParallelism)
    parallelism_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
    )
    preferred = PREFERRED_SETTINGS | (
        dict.fromkeys(parallelism_keys, cores) if is_local(spark) else {}
    )
    unset = {
        key: value
        for key, value in preferred.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in (unset | REQUIRED_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


def create_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a configured session. Master and resources come from ``settings`` or spark-submit."""
    defaults = {
        "spark.app.name": "tallyhouse",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Recording the Python call site of every expression makes plans much slower to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # One nightly build generates more classes than the default cache of 100 holds.
        "spark.sql.codegen.cache.maxEntries": "1000",
    }
    return prepare(
        SparkSession.builder.config(map=defaults | (settings or {})).getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently so small ones do not leave cores idle, and return their results."""
    with ThreadPoolExecutor(len(steps) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
