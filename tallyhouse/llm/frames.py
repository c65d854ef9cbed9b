"""DataFrame helpers for operators that pass the caller's columns through unchanged."""

import json
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.storage.scratch import create_scratch_folder

# Parquet options that keep row groups, and therefore read batches, small even with multi-megabyte rows.
LARGE_ROW_OPTIONS = {
    "parquet.block.size": 2**23,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 100,
    "parquet.enable.dictionary": False,
}


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def attach(df: DataFrame, lookup_df: DataFrame, **join_keys: Column) -> DataFrame:
    """Left join the non-key columns of ``lookup_df``, which must have at most one row per key, onto ``df``.

    Each keyword maps a key column of ``lookup_df`` to an expression over ``df``; the join is null-safe.
    Joined columns overwrite those with the same name. Spark broadcasts ``lookup_df`` if its runtime size
    allows. Otherwise, both sides come directly from a shuffle, so Spark can split skewed keys.
    """
    struct_col = unique_column_name(df, "details")
    key_cols = {name: unique_column_name(df, f"key_{name}") for name in join_keys}
    keyed_df = df.withColumns(
        {key_cols[name]: expr for name, expr in join_keys.items()}
    )
    join_conditions = [
        F.col(key_cols[name]).eqNullSafe(F.col(struct_col)[name]) for name in join_keys
    ]
    joined_df = keyed_df.join(
        lookup_df.select(F.struct("*").alias(struct_col)), join_conditions, "left"
    )
    new_columns = {
        name: F.col(struct_col)[name]
        for name in lookup_df.columns
        if name not in join_keys
    }
    return joined_df.withColumns(new_columns).drop(struct_col, *key_cols.values())


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows. Unlike ``createDataFrame``, this starts no Python worker."""
    row_type = StructType.fromDDL(schema)
    rows_json = F.lit(json.dumps([dict(zip(row_type.names, row)) for row in rows]))
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(rows_json, f"array<{row_type.simpleString()}>"))
    )


def materialize_large_rows(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame with large binary values to scratch storage and read it back, so it is computed only once."""
    path = create_scratch_folder(df.sparkSession, label).path("rows")
    options = LARGE_ROW_OPTIONS | {
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": 1,
    }
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pack_row(keys: pa.Table, arrays: Mapping[str, np.ndarray]) -> pa.Table:
    """Return the first row of ``keys`` with each array's bytes appended as a binary column."""
    row = keys.slice(0, 1)
    for name, array in arrays.items():
        row = row.append_column(name, pa.array([array.tobytes()], pa.binary()))
    return row


def unpack_array(
    batch: pa.RecordBatch, column: str, row_idx: int, dtype: type
) -> np.ndarray:
    """Deserialize an array stored by ``pack_row``. The result is flat and read-only."""
    return np.frombuffer(batch[column][row_idx].as_py(), dtype)
