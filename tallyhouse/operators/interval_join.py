"""Point-in-time join: match each event to the interval for its key that contains its timestamp.

A plain range join would compare every event with every interval for its key, and the account with
the most events also has the longest history. Long histories are therefore binned into equal-width
time cells, and the cell index is added to the join key. Each event is then compared only with nearby
intervals, and a hot key is spread across many tasks. Cells with bursts of intervals are subdivided
recursively. Hot keys with short histories are left to adaptive query execution (AQE) to split.
Binning never changes the result.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.date_tasks import TASK_COLUMN, copartition_by_date
from tallyhouse.operators.skew import MAX_HOT_KEYS, key_hash, find_largest_groups

# Split a key with more than LONG_HISTORY intervals, and a cell with more than CROWDED_CELL interval starts.
LONG_HISTORY, CROWDED_CELL = 16, 500
INTERVALS_PER_CELL = 2
# Each split divides a dense cell by at least 250, so six levels go from years to microseconds.
MAX_SPLIT_DEPTH = 6


def join_valid_at(
    events: DataFrame,
    intervals: DataFrame,
    key: str,
    at: str,
    how: str = "inner",
    event_id: str | None = None,
) -> DataFrame:
    """Join events to intervals on ``key`` where ``valid_from <= at < valid_to``.

    If ``event_id`` (a high-cardinality column) is given, the output of an inner join is partitioned by date.
    """
    join_keys, threshold = [key], LONG_HISTORY
    interval_starts = intervals.selectExpr(key, "valid_from")
    binned_intervals = intervals.where("valid_from < valid_to")
    while (
        len(join_keys) <= MAX_SPLIT_DEPTH
        and (grids := _compute_grids(interval_starts, join_keys, threshold)).num_rows
    ):
        add_cell = partial(
            _add_cell_column,
            F.broadcast(events.sparkSession.createDataFrame(grids)),
            join_keys,
        )
        events = add_cell(events, _cell_index_sql(at))
        binned_intervals = add_cell(
            binned_intervals,
            f"explode(sequence({_cell_index_sql('valid_from')}, {_cell_index_sql('valid_to')}))",
        )
        join_keys = [*join_keys, events.columns[-1]]
        if max(grids["key_rows"].to_pylist()) <= CROWDED_CELL:
            break
        interval_starts = add_cell(interval_starts, _cell_index_sql("valid_from"))
        threshold = CROWDED_CELL

    if event_id and how == "inner":
        events, binned_intervals = copartition_by_date(
            events, binned_intervals, join_keys, at, event_id
        )
        join_keys = [*join_keys, TASK_COLUMN]
    key_aliases = {name: f"_of_{name}" for name in join_keys}
    keys_match = " AND ".join(
        f"`{name}` = `{alias}`" for name, alias in key_aliases.items()
    )
    # As in ``join_lookup``, joining on the hash forces a shuffle even if the intervals are already partitioned by key.
    hashes_match = f"{key_hash([key])} = {key_hash([key_aliases[key]])}"
    join_condition = F.expr(
        f"{hashes_match} AND {keys_match} AND `{at}` >= valid_from AND `{at}` < valid_to"
    )
    return events.join(
        binned_intervals.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*join_keys[1:], *key_aliases.values())


def _add_cell_column(
    grids: DataFrame, place: list[str], rows: DataFrame, cell: str
) -> DataFrame:
    """Append a cell index column by evaluating the SQL expression ``cell`` against each row's grid.

    ``place`` lists the columns that identify the grid: the key and any cell columns added so far.
    """
    with_grid = rows.join(grids, F.expr(f"{key_hash(place)} = key_hash"), "left")
    return with_grid.selectExpr(*rows.columns, f"{cell} AS _cell{len(place)}")


def _compute_grids(intervals: DataFrame, place: list[str], threshold: int) -> pa.Table:
    """Compute the origin, cell count and cell width for each ``place`` group that needs splitting.

    Collects at most MAX_HOT_KEYS rows of five numbers. The cell count per group is also capped at
    MAX_HOT_KEYS, so the next level can split all of a group's cells.
    """
    groups = intervals.groupBy(F.expr(f"{key_hash(place)} AS key_hash"))
    start_micros = "unix_micros(valid_from)"
    time_ranges = find_largest_groups(
        groups,
        threshold,
        f"min({start_micros}) AS _origin",
        f"max({start_micros}) AS _end",
    )
    num_cells = f"least(key_rows DIV {INTERVALS_PER_CELL}, {MAX_HOT_KEYS})"
    grid_exprs = [
        "_origin",
        f"{num_cells} AS _cells",
        f"(_end - _origin) DIV {num_cells} + 1 AS _width",
    ]
    return (
        time_ranges.where("_end > _origin")
        .selectExpr("key_hash", "key_rows", *grid_exprs)
        .toArrow()
    )


def _cell_index_sql(time_col: str) -> str:
    """Return SQL for a timestamp's cell index, clamped to the grid's first and last cells."""
    return f"least(greatest((unix_micros(`{time_col}`) - _origin) DIV _width, 0), coalesce(_cells, 0))"
