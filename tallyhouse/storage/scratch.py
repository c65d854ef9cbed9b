"""Scratch space in the cluster's shared checkpoint folder."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import is_local
from tallyhouse.storage.folder import Folder
from tallyhouse.storage.parquet import write_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Create an empty folder that is accessible to all executors and deleted when the application exits."""
    return Folder(spark, _get_shared_root(spark)).new_temporary_folder(
        f"tallyhouse-{label}"
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch space and read it back, so it is computed only once.

    This truncates the lineage and survives executor loss. Downstream steps also get column pruning
    and accurate size statistics for join planning.
    """
    location = create_scratch_folder(df.sparkSession, label).path("rows")
    write_parquet(df, location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()
