"""Detect hot keys that have too many rows for a single task."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

# Maximum number of keys that get skew handling, which bounds the data broadcast or collected.
# Every other key is processed normally and holds less than 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000

# Session config: the approximate row count at or below which a key is never worth splitting.
HOT_KEY_ROWS_SETTING = "spark.tallyhouse.busyKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# The sampling fraction is chosen so that a key at the threshold has about this many sampled rows.
_SAMPLED_ROWS_AT_THRESHOLD = 100
# Hot keys are split into slices this many times smaller than an average partition.
_SPLIT_FACTOR = 4


def key_hash(keys: Sequence[str]) -> str:
    """Return SQL for a 64-bit hash of the key columns. The hash is never null."""
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})"


def find_largest_groups(
    groups: GroupedData, threshold: int, *agg_exprs: str
) -> DataFrame:
    """Return ``key_rows`` and the SQL ``agg_exprs`` for the largest ``key_hash`` groups above ``threshold`` rows."""
    large_groups = groups.agg(*map(F.expr, ["count(*) AS key_rows", *agg_exprs])).where(
        f"key_rows > {threshold}"
    )
    return large_groups.orderBy(F.expr("-key_rows"), "key_hash").limit(MAX_HOT_KEYS)


class HotKeySplit(NamedTuple):
    """Non-skewed rows (``ordinary``), any hot-key rows (``busy``) and the hot-key task count (``busy_tasks``)."""

    ordinary: DataFrame
    busy: DataFrame | None = None
    busy_tasks: int = 0


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], sample_source: DataFrame | None = None
) -> HotKeySplit:
    """Split off the hot keys: those with more rows than an average partition. Each row goes to exactly one side.

    Key counts are estimated by sampling ``df``, or ``sample_source`` if given, which should have a similar
    key distribution and be cheaper to scan. Sampling affects only how work is distributed, never results.
    """
    conf = df.sparkSession.conf
    threshold = int(conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))

    sample_threshold = min(threshold, _SAMPLED_ROWS_AT_THRESHOLD)
    sample = (df if sample_source is None else sample_source).sample(
        sample_threshold / threshold, seed=0
    )
    groups = sample.selectExpr(f"{key_hash(keys)} AS key_hash").rollup("key_hash")
    key_counts = dict(find_largest_groups(groups, sample_threshold).collect())
    avg_partition_rows = key_counts.pop(None, 0) / num_partitions
    hot_key_counts = {
        key: count for key, count in key_counts.items() if count > avg_partition_rows
    }
    if not hot_key_counts:
        return HotKeySplit(df)

    is_hot_key = f"{key_hash(keys)} IN ({', '.join(map(str, hot_key_counts))})"
    num_hot_partitions = min(
        num_partitions,
        math.ceil(_SPLIT_FACTOR * sum(hot_key_counts.values()) / avg_partition_rows),
    )
    return HotKeySplit(
        df.where(f"NOT {is_hot_key}"), df.where(is_hot_key), num_hot_partitions
    )
