"""Tests comparing the generic operators with pure Python reference implementations on skewed input."""

from collections import Counter
from datetime import timedelta
from itertools import accumulate, combinations
from math import ceil
from random import Random
from statistics import correlation, median

import pyarrow as pa
import pytest

from tallyhouse.operators import timeline
from tallyhouse.operators.correlation import compute_correlation_matrix
from tallyhouse.operators.forest import with_roots
from tallyhouse.operators.interval_join import join_valid_at
from tallyhouse.operators.ranking import exact_medians, exact_percentiles
from tallyhouse.operators.skew import HOT_KEY_ROWS_SETTING, split_hot_keys
from tallyhouse.operators.smoothing import with_exponential_smoothing
from tallyhouse.operators.timeline import Timelines, with_trailing_sums
from tests.support.tables import at, settings, values

START = at("2025-01-01")
MINUTE = timedelta(minutes=1)
SKEWED_KEYS = ["hot"] * 12 + [None] * 6 + ["a", "b", "c"]


def table(spark, rows, columns):
    return spark.createDataFrame(
        pa.table(list(map(pa.array, zip(*rows))), columns.split())
    )


@pytest.fixture(params=["whole", "sliced"])
def either_way(request, spark):
    with settings(
        spark, {HOT_KEY_ROWS_SETTING: "40"} if request.param == "sliced" else {}
    ):
        yield request.param


def test_timeline_measures_match_python_reference(spark, either_way):
    rng = Random(1)
    rows = [
        (rng.choice(SKEWED_KEYS), n, rng.choice([None, None, rng.randrange(-50, 50)]))
        for n in range(300)
    ]
    timelines = Timelines.of(table(spark, rows, "key n x"), ["key"], ["n"])
    assert (timelines.sliced is not None) == (either_way == "sliced")
    measure_names = [
        "running_sum",
        "earlier_max",
        "overall_max",
        "previous",
        "following",
        "last_known",
    ]
    result = timelines.measure(
        place=timeline.row_number(),
        **{name: getattr(timeline, name)("x") for name in measure_names},
    )

    expected = []
    for key, n, _ in rows:
        partition = [x for other_key, _, x in rows if other_key == key]
        row_number = sum(other_key == key and m <= n for other_key, m, _ in rows)
        preceding_values, running_values, all_values = (
            [x for x in partition[:end] if x is not None]
            for end in (row_number - 1, row_number, None)
        )
        running_sum, last_non_null = (
            (sum(running_values), running_values[-1])
            if running_values
            else (None, None)
        )
        lag_and_lead = [None, *partition][row_number - 1], [*partition, None][
            row_number
        ]
        expected.append(
            (
                n,
                row_number,
                running_sum,
                max(preceding_values, default=None),
                max(all_values, default=None),
                *lag_and_lead,
                last_non_null,
            )
        )
    assert values(result.rows(), "n", "place", *measure_names) == expected


def test_duplicate_rows_are_sliced_and_numbered_without_gaps(spark):
    duplicates_df = spark.range(0, 1600, 1, 16).selectExpr("'hot' AS key", "0 AS time")
    with settings(spark, {HOT_KEY_ROWS_SETTING: "100"}):
        timelines = Timelines.of(duplicates_df, ["key"], ["time"])
    assert max(Counter(values(timelines.sliced, "_slice")).values()) <= 200
    assert values(timelines.measure(n=timeline.row_number()).rows(), "n") == [
        (n,) for n in range(1, 1601)
    ]


def test_detects_hot_keys_by_sampling(spark):
    df = spark.range(1_500_000).selectExpr("if(id % 3 = 0, -1, id % 1000) AS key")
    regular_df, hot_df, _ = split_hot_keys(df, ["key"])
    assert (regular_df.count(), values(hot_df.groupBy("key").count())) == (
        1_000_000,
        [(-1, 500_000)],
    )


def test_trailing_sums_exclude_window_start_and_include_ties(spark, either_way):
    rng = Random(2)
    rows = [
        (
            n,
            rng.choice(SKEWED_KEYS),
            START + rng.randrange(30) * MINUTE,
            rng.choice([None, 2, -7]),
        )
        for n in range(250)
    ]
    result_df = with_trailing_sums(
        table(spark, rows, "n key time x"),
        ["key"],
        "time",
        5 * MINUTE,
        size="1",
        total="x",
    )
    windows = [
        [x or 0 for _, k, t, x in rows if k == key and end - 5 * MINUTE < t <= end]
        for _, key, end, _ in rows
    ]
    assert values(result_df, "n", "size", "total") == [
        (n, len(window), sum(window)) for n, window in enumerate(windows)
    ]


def test_interval_join_matches_containing_interval_in_short_and_long_histories(spark):
    rng = Random(3)
    intervals = []
    for key, version_count in (("hot", 200), ("a", 3), (None, 30)):
        starts = sorted(
            START + rng.randrange(500) * MINUTE for _ in range(version_count)
        )
        intervals += [
            (key, start, end)
            for start, end in zip(starts, [*starts[1:], at("9999-12-31")])
        ]
    events = [
        (n, rng.choice(SKEWED_KEYS), START + rng.randrange(-20, 520) * MINUTE)
        for n in range(600)
    ]
    joined_df = join_valid_at(
        table(spark, [*events, (600, "hot", None)], "n key time"),
        table(spark, intervals, "key valid_from valid_to"),
        "key",
        "time",
        "left",
    )
    expected = [
        (
            n,
            next(
                (
                    start
                    for interval_key, start, end in intervals
                    if key and interval_key == key and start <= time < end
                ),
                None,
            ),
        )
        for n, key, time in events
    ]
    assert values(joined_df, "n", "valid_from") == [*expected, (600, None)]


def test_interval_join_subdivides_dense_time_buckets(spark, capsys):
    timestamp_template = "timestamp_millis(1700000000000 + id * {})"
    intervals_df = spark.range(3000).selectExpr(
        "'hot' AS key",
        f"if(id = 0, TIMESTAMP '1970-01-01', {timestamp_template.format(10)}) AS valid_from",
        f"if(id = 2999, TIMESTAMP '9999-12-31', {timestamp_template.format('10 + 10')}) AS valid_to",
        "id AS number",
    )
    events_df = spark.range(-5, 10_005).selectExpr(
        "'hot' AS key", f"{timestamp_template.format(3)} AS time", "id"
    )
    joined_df = join_valid_at(events_df, intervals_df, "key", "time")
    assert values(joined_df, "id", "number") == [
        (n, min(max(3 * n // 10, 0), 2999)) for n in range(-5, 10_005)
    ]
    joined_df.explain()
    assert "_cell2" in capsys.readouterr().out


def test_exact_percentiles_and_medians_match_python_reference(spark, either_way):
    rng = Random(4)

    def generate_amount():
        return rng.choice(
            [0.0, -3.0, rng.uniform(5, 5.0001), rng.lognormvariate(0, 6), -rng.random()]
        )

    groups = {
        key: [generate_amount() for _ in range(size)]
        for key, size in (("a", 1), ("b", 2), ("c", 7), ("hot", 400))
    }
    df = table(
        spark, [(key, x) for key, xs in groups.items() for x in [*xs, None]], "key x"
    )
    percentiles = [1, 50, 80, 85, 99, 100]
    expected = [
        (key, p, sorted(xs)[ceil(p * len(xs) / 100) - 1])
        for key, xs in groups.items()
        for p in percentiles
    ]
    assert (
        values(exact_percentiles(df, ["key"], "x", percentiles), "key", "percent", "x")
        == expected
    )
    assert values(exact_medians(df, ["key"], "x")) == [
        (key, len(xs), median(xs)) for key, xs in groups.items()
    ]


def test_resolves_roots_in_deep_and_wide_trees(spark):
    parents = (
        {0: None, 100: None, 200: None}
        | {n: n - 1 for n in range(1, 70)}
        | dict.fromkeys(range(101, 150), 100)
    )
    result_df = with_roots(
        table(spark, parents.items(), "node parent"), "node", "parent"
    )
    expected = [
        (n, n // 100 * 100, n if n < 100 else int(n % 100 > 0)) for n in sorted(parents)
    ]
    assert values(result_df, "node", "root", "depth") == expected


@pytest.mark.parametrize("weight", [0.1, 0.9])
def test_exponential_smoothing_matches_recurrence_across_block_boundaries(
    spark, weight
):
    rng = Random(5)
    prices = [10 ** rng.uniform(-8, 8) for _ in range(4000)]
    df = table(
        spark, [("a", n, price) for n, price in enumerate(prices)], "key n price"
    )
    smoothed = [
        x
        for _, x in values(
            with_exponential_smoothing(df, ["key"], "n", "price", weight),
            "n",
            "smoothed",
        )
    ]
    expected = accumulate(
        prices, lambda ema, price: weight * price + (1 - weight) * ema
    )
    assert smoothed == pytest.approx(list(expected), rel=1e-11)


def test_correlation_matrix_computes_each_pair_once_across_tiles(spark):
    rng = Random(6)
    series = {
        name: {n: rng.gauss(0, 1) for n in range(30) if rng.random() < 0.7}
        for name in "ABCDEFGab"
    }
    series["flat"] = dict.fromkeys(range(30), 0.1)
    points = [
        (name, START + n * MINUTE, x)
        for name, xs in series.items()
        for n, x in xs.items()
    ]
    matrix_df = compute_correlation_matrix(
        table(spark, points, "series time value"),
        14,
        series_per_band=3,
        block=7 * MINUTE,
    )

    expected = []
    for first, second in combinations(sorted(series), 2):
        common_times = series[first].keys() & series[second].keys()
        if len(common_times) >= 14:
            x, y = ([series[name][n] for n in common_times] for name in (first, second))
            coefficient = None if second == "flat" else pytest.approx(correlation(x, y))
            expected.append((first, second, len(common_times), coefficient))
    assert values(matrix_df) == expected
