"""Corpus table loading and the 20% document holdout split that is excluded from all training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import prepare


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory."""
    return prepare(spark).read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` is held out for model evaluation. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)
