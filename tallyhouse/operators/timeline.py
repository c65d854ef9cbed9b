"""Skew-tolerant window functions over time-ordered rows per key.

A window partitioned by user puts all rows of the largest account into one task. ``Timelines`` uses
that standard window for non-skewed keys only. Rows of hot keys are range-partitioned into slices of
roughly equal size, regardless of their distribution over time. Then, for each set of measures:

1. Each slice is aggregated into one summary row.
2. A small window over the summaries computes the state before and after each slice.
3. That state is added to the slice as a leading and a trailing boundary row.
4. The window function runs within each slice, with the boundary rows representing the other slices.

Both paths produce the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.times import interval, to_micros
from tallyhouse.operators.skew import split_hot_keys
from tallyhouse.storage.scratch import materialize

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

WindowFunction = Callable[[str, WindowSpec], Column]


@dataclass(frozen=True)
class WindowMeasure:
    """A window function over the SQL expression ``value``, with the logic to propagate state across slices.

    ``summarize`` aggregates a slice, and ``carry`` runs over those summaries. Its result goes in the
    slice's leading boundary row, or in the trailing one if ``looks_ahead`` is set.
    """

    value: str
    compute: WindowFunction
    summarize: Callable[[str], Column]
    carry: WindowFunction
    looks_ahead: bool = False


def _make_window_function(
    function: Callable[[str], Column], frame: tuple[int, int] | None = None
) -> WindowFunction:
    return lambda column, window: function(column).over(
        window.rowsBetween(*frame) if frame else window
    )


def running_sum(value: str) -> WindowMeasure:
    """Return a measure for the cumulative sum up to and including the current row."""
    return WindowMeasure(
        value,
        _make_window_function(F.sum, _CUMULATIVE_FRAME),
        F.sum,
        _make_window_function(F.sum, _PRECEDING_FRAME),
    )


def row_number() -> WindowMeasure:
    """Return a measure for the 1-based row number."""
    return running_sum("1")


def earlier_max(value: str) -> WindowMeasure:
    """Return a measure for the maximum over all preceding rows."""
    return WindowMeasure(
        value,
        _make_window_function(F.max, _PRECEDING_FRAME),
        F.max,
        _make_window_function(F.max, _PRECEDING_FRAME),
    )


def overall_max(value: str) -> WindowMeasure:
    """Return a measure for the maximum over all rows of the key."""
    return WindowMeasure(
        value,
        _make_window_function(F.max, _UNBOUNDED_FRAME),
        F.max,
        _make_window_function(F.max, _UNBOUNDED_FRAME),
    )


def previous(value: str) -> WindowMeasure:
    """Return a measure for the previous row's value (``lag``)."""
    return WindowMeasure(
        value,
        _make_window_function(F.lag),
        lambda column: F.max_by(column, "_place"),
        _make_window_function(F.lag),
    )


def following(value: str) -> WindowMeasure:
    """Return a measure for the next row's value (``lead``)."""
    return WindowMeasure(
        value,
        _make_window_function(F.lead),
        lambda column: F.min_by(column, "_place"),
        _make_window_function(F.lead),
        looks_ahead=True,
    )


def last_known(value: str) -> WindowMeasure:
    """Return a measure for the last non-null value up to and including the current row (forward fill)."""
    last_non_null = partial(F.last, ignorenulls=True)

    def get_last_non_null_in_slice(column: str) -> Column:
        return F.max_by(column, F.when(F.col(column).isNotNull(), F.col("_place")))

    return WindowMeasure(
        value,
        _make_window_function(last_non_null, _CUMULATIVE_FRAME),
        get_last_non_null_in_slice,
        _make_window_function(last_non_null, _PRECEDING_FRAME),
    )


@dataclass(frozen=True)
class Timelines:
    """Ordered rows per key. Usage: ``Timelines.of(rows, keys, order_by).measure(total=running_sum("x")).rows()``."""

    keys: Sequence[str]
    order: Sequence[Column | str]
    whole: DataFrame
    sliced: DataFrame | None
    slices: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column | str],
        like: DataFrame | None = None,
    ) -> Timelines:
        """Detect hot keys with ``split_hot_keys`` and materialize their rows in slices. Null is a valid key."""
        regular_df, hot_df, num_slices = split_hot_keys(rows, keys, like)
        return cls(
            keys,
            order_by,
            regular_df,
            None if hot_df is None else _slice(hot_df, [*keys, *order_by], num_slices),
            num_slices,
        )

    def measure(self, **measures: WindowMeasure) -> Timelines:
        """Add one column per measure."""
        input_exprs = [
            f"{measure.value} AS {_input(name)}" for name, measure in measures.items()
        ]
        with_inputs = self.transform(lambda rows: rows.selectExpr("*", *input_exprs))
        regular_df = _compute_measures(
            with_inputs.whole,
            measures,
            Window.partitionBy(*self.keys).orderBy(*self.order),
        )
        if with_inputs.sliced is None:
            return replace(self, whole=regular_df)
        boundaries_df = _build_slice_boundaries(with_inputs.sliced, self.keys, measures)
        padded_df = with_inputs.sliced.withColumn("_edge", F.lit(0)).unionByName(
            boundaries_df, allowMissingColumns=True
        )
        repartitioned_df = padded_df.repartitionById(self.slices, "_slice")
        sliced_df = _compute_measures(
            repartitioned_df,
            measures,
            Window.partitionBy("_slice", *self.keys).orderBy("_edge", "_place"),
        )
        return replace(
            self, whole=regular_df, sliced=sliced_df.where("_edge = 0").drop("_edge")
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Timelines:
        """Apply ``func`` to filter rows or add columns between measures.

        The final transformation may also aggregate within each key, which avoids another shuffle for non-skewed keys.
        """
        return replace(
            self,
            whole=func(self.whole),
            sliced=None if self.sliced is None else func(self.sliced),
        )

    def rows(self) -> DataFrame:
        """Return the rows of all keys as a single DataFrame."""
        return (
            self.whole
            if self.sliced is None
            else self.whole.unionByName(self.sliced.drop("_slice", "_place"))
        )


def with_trailing_sums(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    period: timedelta,
    **values: str,
) -> DataFrame:
    """Add a per-key rolling sum of each count or USD value over the ``period`` ending at the row's ``time_col``.

    The window excludes its start and includes its end, and an empty sum is 0. A sliding frame would
    re-aggregate the whole period for every row, so each sum is computed as the difference of two running
    totals. Hot keys use a single running total instead: each value is added at its timestamp and
    subtracted one period later. ``rows`` is scanned several times, so materialize it first.
    """
    regular_df, hot_df, _ = split_hot_keys(rows, keys)
    time_window = Window.partitionBy(*keys).orderBy("_clock")

    def cumulative_sum(value: str, end_offset: int) -> Column:
        return F.zeroifnull(
            F.sum(F.expr(value)).over(
                time_window.rangeBetween(Window.unboundedPreceding, end_offset)
            )
        )

    trailing_sums = {
        name: cumulative_sum(value, 0) - cumulative_sum(value, -to_micros(period))
        for name, value in values.items()
    }
    regular_sums_df = (
        regular_df.withColumn("_clock", F.unix_micros(time_col))
        .withColumns(trailing_sums)
        .drop("_clock")
    )
    if hot_df is None:
        return regular_sums_df

    additions_df = hot_df.selectExpr(
        *keys,
        time_col,
        *(f"zeroifnull({value}) AS {name}_step" for name, value in values.items()),
    )
    delta_cols = [f"{name}_step" for name in values]
    retractions_df = additions_df.withColumns(
        {time_col: F.col(time_col) + interval(period)}
        | {column: -F.col(column) for column in delta_cols}
    )
    deltas_df = additions_df.union(retractions_df).withColumn("_reads", F.lit(False))
    events_df = hot_df.withColumn("_reads", F.lit(True)).unionByName(
        deltas_df, allowMissingColumns=True
    )
    running_totals = Timelines.of(events_df, keys, [time_col, "_reads"]).measure(
        **dict(zip(values, map(running_sum, delta_cols)))
    )
    return regular_sums_df.union(
        running_totals.rows().where("_reads").select(regular_sums_df.columns)
    )


def _slice(rows: DataFrame, order_by: Sequence[Column | str], count: int) -> DataFrame:
    """Range-partition and materialize the rows, adding a ``_slice`` id and an increasing ``_place`` sort key.

    Ties are broken by source partition id, so even a large group of duplicates is split across slices,
    and the split is deterministic across task retries.
    """
    partitioned_df = rows.withColumn(
        "_origin", F.spark_partition_id()
    ).repartitionByRange(count, *order_by, "_origin")
    id_cols = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    return materialize(
        partitioned_df.sortWithinPartitions(*order_by)
        .withColumns(id_cols)
        .drop("_origin"),
        "slices",
    )


def _input(name: str) -> str:
    """Return the name of the temporary column that holds a measure's input."""
    return f"_{name}_input"


def _compute_measures(
    rows: DataFrame, measures: dict[str, WindowMeasure], window: WindowSpec
) -> DataFrame:
    measure_cols = {
        name: measure.compute(_input(name), window)
        for name, measure in measures.items()
    }
    return rows.withColumns(measure_cols).drop(*map(_input, measures))


def _build_slice_boundaries(
    sliced: DataFrame, keys: Sequence[str], measures: dict[str, WindowMeasure]
) -> DataFrame:
    """Build the leading (``_edge`` = -1) and trailing (``_edge`` = 1) boundary rows for each key and slice."""
    measures_by_col = {_input(name): measure for name, measure in measures.items()}
    summaries_df = sliced.groupBy(*keys, "_slice").agg(
        *(
            measure.summarize(name).alias(name)
            for name, measure in measures_by_col.items()
        )
    )
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    is_trailing = F.col("_edge") == 1
    return (
        summaries_df.withColumns(
            {
                name: measure.carry(name, slice_window)
                for name, measure in measures_by_col.items()
            }
        )
        .withColumn("_edge", F.explode(F.lit([-1, 1])))
        .withColumns(
            {
                name: F.when(is_trailing == measure.looks_ahead, F.col(name))
                for name, measure in measures_by_col.items()
            }
        )
    )
