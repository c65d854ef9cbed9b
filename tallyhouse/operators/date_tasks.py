"""Partition events by date and replicate intervals to the partitions that may need them.

Joining events by key and then writing them by date would shuffle them twice. Instead, events are
shuffled once, by date, and the much narrower intervals are co-partitioned with them.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import key_hash

# The column that holds a row's target partition ID.
TASK_COLUMN = "_task"
# Events are distributed evenly, with the target rows per partition clamped to this range.
FEWEST_ROWS, MOST_ROWS = 1_000, 500_000

_DAY_COUNTS_SCHEMA = pa.schema(
    {"_day": pa.int32(), "_below": pa.int64(), "_size": pa.int64()}
)
_TASK_RANGES_SCHEMA = pa.schema(
    {TASK_COLUMN: pa.int32(), "_first_day": pa.int32(), "_last_day": pa.int32()}
)


def copartition_by_date(
    events: DataFrame, intervals: DataFrame, keys: Sequence[str], at: str, event_id: str
) -> tuple[DataFrame, DataFrame]:
    """Both sides, partitioned alike by the added column ``TASK``. Events without a time are left out.

    A task takes consecutive dates, and a busy date is split by ``event_id``. An interval goes to the tasks
    whose dates it touches and that have an event with its keys. The calendar bounds what is collected.
    """
    spark = events.sparkSession
    events_with_day = events.withColumn("_day", F.expr(_day(at)))
    day_counts = dict(
        sorted(events_with_day.groupBy("_day").count().dropna().collect())
    )
    *offsets, total_rows = accumulate(day_counts.values(), initial=0)
    rows_per_partition = min(
        max(math.ceil(total_rows / spark.sparkContext.defaultParallelism), FEWEST_ROWS),
        MOST_ROWS,
    )
    first_days, last_days = {}, {}
    for (day, row_count), offset in zip(day_counts.items(), offsets, strict=True):
        for partition_id in range(
            offset // rows_per_partition,
            (offset + row_count - 1) // rows_per_partition + 1,
        ):
            first_days.setdefault(partition_id, day)
            last_days[partition_id] = day

    def broadcast_lookup(schema: pa.Schema, *columns) -> DataFrame:
        return F.broadcast(
            spark.createDataFrame(
                pa.table([list(column) for column in columns], schema=schema)
            )
        )

    assigned_events = events_with_day.join(
        broadcast_lookup(_DAY_COUNTS_SCHEMA, day_counts, offsets, day_counts.values()),
        "_day",
    ).select(
        *events.columns,
        F.expr(
            f"int((_below + pmod({key_hash([event_id])}, _size)) DIV {rows_per_partition}) AS {TASK_COLUMN}"
        ),
    )
    partitions_by_key = assigned_events.groupBy(*keys).agg(
        F.collect_set(TASK_COLUMN).alias(TASK_COLUMN)
    )
    replicated_intervals = (
        intervals.join(partitions_by_key, list(keys))
        .withColumn(TASK_COLUMN, F.explode(TASK_COLUMN))
        .join(
            broadcast_lookup(
                _TASK_RANGES_SCHEMA, first_days, first_days.values(), last_days.values()
            ),
            TASK_COLUMN,
        )
        .where(
            f"{_day('valid_from')} <= _last_day AND {_day('valid_to')} >= _first_day"
        )
        .select(*intervals.columns, TASK_COLUMN)
    )
    num_partitions = max(len(first_days), 1)
    return assigned_events.repartitionById(
        num_partitions, TASK_COLUMN
    ), replicated_intervals.repartitionById(num_partitions, TASK_COLUMN)


def _day(time_col: str) -> str:
    return f"unix_date(to_date(`{time_col}`))"
