"""Small test cases with hand-calculated results, using timestamps exactly on and just past each boundary."""

import hashlib
import json
import math
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tallyhouse.named_queries import get_named_queries
from tallyhouse.sources.schemas import INPUT_SCHEMAS
from tests.support.tables import (
    at,
    make_candle,
    write_landing_tables,
    make_transaction,
    values,
    version,
)

NOON = at("2025-03-01 12:00")
TICK = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
JANUARY, FEBRUARY, MARCH, APRIL = (date(2025, month, 1) for month in (1, 2, 3, 4))


@pytest.fixture
def given(spark, tmp_path):
    """Provide a factory that writes input tables and returns a query runner.

    The runner takes a query name and optional columns, and returns the sorted result rows.
    Omitted tables are empty, except ``user_snapshots``, which defaults to u1 and u2 always at KYC level 1.
    """

    def make_query_runner(**tables):
        default_tables = {
            "user_snapshots": [version(user, 1, "2024-01-01") for user in ("u1", "u2")]
        }
        landing_dir = write_landing_tables(
            tmp_path, **dict.fromkeys(INPUT_SCHEMAS, ()) | default_tables | tables
        )
        return lambda name, *columns: values(
            get_named_queries()[name](spark, landing_dir), *columns
        )

    return make_query_runner


def make_payment(txn_id, created_at, usd, user="u1", status="completed"):
    return make_transaction(txn_id, created_at, user, pays=(usd, "USDT"), status=status)


def test_marts_and_volume_reports(given):
    run_query = given(
        raw_users=[
            ("u1", 2, "2024-12-05", None),
            ("u2", 1, "2024-12-31", None),
            ("u3", 0, "2025-01-01", None),
        ],
        user_snapshots=[
            version("u1", 1, "2024-01-01"),
            version("u1", 2, "2025-04-01"),
            version("u2", 1, "2024-01-01"),
        ],
        raw_transactions=[
            make_payment("t1", "2025-03-01", 10),
            make_payment("t2", "2025-03-31 23:59:59.999999", None),
            make_payment("t3", "2025-03-01", 20, "u2"),
            make_payment("t4", "2025-04-01", 70),
            make_payment("t5", "2025-04-02", 500, status="failed"),
        ],
    )
    lifetime_columns = [
        "total_kyc_changes",
        "total_transactions",
        "completed_transactions",
        "total_usd_volume",
    ]
    assert run_query(
        "dim_users",
        "user_id",
        *lifetime_columns,
        "last_transaction_date",
        "user_status",
    ) == [
        ("u1", 2, 4, 3, 80, at("2025-04-02"), "active"),
        ("u2", 1, 1, 1, 20, at("2025-03-01"), "active"),
        ("u3", 0, 0, 0, 0, None, "inactive"),
    ]
    assert [row[1:] for row in run_query("agg_monthly_volume")] == [
        (2025, 3, 1, 30, 3, 2, 15),
        (2025, 4, 2, 70, 1, 1, 70),
    ]
    assert run_query("calendar_volume_rollup") == [
        ("all", None, 4, 100, 2),
        *(
            ("day", MARCH, 2, 30, 2),
            ("day", date(2025, 3, 31), 1, 0, 1),
            ("day", APRIL, 1, 70, 1),
        ),
        *(("month", MARCH, 3, 30, 2), ("month", APRIL, 1, 70, 1)),
        *(("quarter", JANUARY, 3, 30, 2), ("quarter", APRIL, 1, 70, 1)),
        ("year", JANUARY, 4, 100, 2),
    ]
    assert run_query("user_volume_deciles") == [
        (1, 1, 80, 80, 80, 0.8),
        (6, 1, 20, 20, 20, 0.2),
    ]
    assert run_query("cohort_retention") == [
        (date(2024, 12, 1), 3, 2, 2, 1.0),
        (date(2024, 12, 1), 4, 2, 1, 0.5),
    ]
    assert [
        row for row in run_query("user_month_end_positions") if row[1] == "USDT"
    ] == [
        *(("u1", "USDT", MARCH, -10, -10), ("u1", "USDT", APRIL, -70, -80)),
        *(("u2", "USDT", MARCH, -20, -20), ("u2", "USDT", APRIL, 0, -20)),
    ]
    active_by_day = {
        day.day: counts
        for day, *counts in run_query("rolling_active_users")
        if day < APRIL
    }
    assert [active_by_day[day] for day in (1, 7, 8, 30, 31)] == [
        [2, 2, 2, 2],
        [0, 2, 2, 0],
        *[[0, 0, 2, 0]] * 2,
        [1, 1, 1, 0],
    ]


def test_transaction_valuation_reports(given):
    sales = [
        make_transaction(f"t{usdt}", NOON, pays=(8, "AAA"), gets=(usdt, "USDT"))
        for usdt in (12, 16)
    ]
    unpriced = [
        make_transaction("late", NOON + HOUR, "u1", (8, "AAA"), (5, "USDT")),
        make_transaction("odd", NOON, "u1", (1, "X"), (1, "Y")),
    ]
    run_query = given(
        raw_users=[("u1", 3, None, None)],
        raw_transactions=sales + unpriced,
        raw_rates=[make_candle("AAA", NOON, 2), make_candle("USDT", NOON, 1)],
    )
    assert run_query("valuation_coverage") == [
        (MARCH, "AAA", "USDT", 3, 2, 1, 0, 1),
        (MARCH, "X", "Y", 1, 0, 0, 1, 0),
    ]
    assert run_query("execution_spread") == [
        (MARCH, "AAA", "USDT", 2, 32, 28, 0.875, 0.75)
    ]
    assert run_query("valuation_market_gap") == [(MARCH, "AAA", 3, 2, 13, 37, -24)]
    assert run_query("volume_by_kyc_level") == [(MARCH, 1, 3, 4, 1, 13)]


def test_funnel_counts_skipped_levels_and_audit_sample_is_weighted_by_stratum(given):
    txn_ids = [f"t{n}" for n in range(30)]
    run_query = given(
        raw_users=[(user, 0, "2025-01-01", None) for user in ("u1", "u2", "u3", "u4")],
        user_snapshots=[
            version("u1", 2, "2025-01-02"),
            version("u2", 1, "2025-01-05"),
            version("u3", 0, "2025-01-01"),
        ],
        raw_transactions=[make_transaction(txn_id, NOON) for txn_id in txn_ids],
    )
    assert run_query("kyc_verification_funnel") == [
        (JANUARY, 1, 4, 2, 0.5, 2.5),
        (JANUARY, 2, 4, 1, 0.25, 1),
    ]
    sampled_ids = sorted(
        txn_ids,
        key=lambda txn_id: hashlib.sha256(f"audit-1:{txn_id}".encode()).digest(),
    )[:25]
    assert run_query("kyc_audit_sample", "txn_id", "stratum_size", "weight") == [
        (txn_id, 30, 1.2) for txn_id in sorted(sampled_ids)
    ]


def test_pending_transaction_changes_aging_bucket_at_exactly_24_hours(given):
    run_time = at("2025-05-01 02:00")
    ages = {"a day": 24 * HOUR, "not yet": 24 * HOUR - TICK, "settled": HOUR}
    run_query = given(
        raw_transactions=[
            make_payment(txn_id, run_time - age, 3, status="pending")
            for txn_id, age in ages.items()
        ],
        transaction_changes=[
            (1, run_time, *make_payment("settled", NOON, 3)),
            (2, run_time + TICK, *make_transaction("a day", NOON)),
        ],
    )
    assert [row[:4] for row in run_query("pending_transaction_aging")] == [
        ("USDT", 1, 1, 3),
        ("USDT", 24, 1, 3),
    ]


def test_session_continues_after_gap_of_exactly_30_minutes(given):
    timestamps = [NOON, NOON + 30 * MINUTE, NOON + HOUR + TICK]
    run_query = given(
        raw_transactions=[
            make_transaction(f"t{n}", ts) for n, ts in enumerate(timestamps)
        ]
        * 2
    )
    assert run_query("trading_sessions") == [
        ("u1", 1, *timestamps[:2], 2, 2, 1),
        ("u1", 2, timestamps[2], timestamps[2], 1, 1, 1),
    ]


def test_conversion_parent_is_latest_prior_receipt_within_one_hour_inclusive(given):
    spend_times = {
        "same time": NOON - MINUTE,
        "after an hour": NOON + HOUR,
        "too late": NOON + HOUR + TICK,
    }
    receipts = [
        make_transaction("older", NOON - MINUTE),
        make_transaction("tie b", NOON),
        make_transaction("tie a", NOON),
        make_transaction("other", NOON, "u2"),
    ]
    run_query = given(
        raw_transactions=receipts
        + [
            make_transaction(*spend, pays=(1, "AAA"), gets=(1, "BBB"))
            for spend in spend_times.items()
        ]
    )
    assert [row for row in run_query("conversion_chains") if row[2]] == [
        ("after an hour", "u1", "tie a", "tie a", 1, 2)
    ]


def test_last_known_rate_is_valid_for_24_hours_from_candle_close(given):
    timestamps = [
        NOON + HOUR - TICK,
        NOON + HOUR,
        NOON + 25 * HOUR,
        NOON + 25 * HOUR + TICK,
    ]
    trades = [
        make_transaction(f"t{n}", ts, pays=(2, "AAA"), gets=(5, "USDT"))
        for n, ts in enumerate(timestamps)
    ]
    run_query = given(
        raw_transactions=trades,
        raw_rates=[make_candle("AAA", NOON, 3), make_candle("AAA", NOON, 2)],
    )
    assert [
        value
        for _, value in run_query(
            "usd_valuation_last_known_rate", "txn_id", "usd_value"
        )
    ] == [None, 6, 6, None]
    assert [row[-2:] for row in run_query("usd_valuation_direct_price")] == [
        (6, "source_rate"),
        *[(5, "direct_usdt")] * 3,
    ]


def test_kyc_level_intervals_transitions_and_720_hour_upgrade_windows(given):
    started_at = NOON - 1440 * HOUR
    updated_at = NOON - 1000 * HOUR
    downgraded_at = at("2025-04-01")
    intervals = [
        (1, started_at, updated_at),
        (1, updated_at, NOON),
        (3, NOON, downgraded_at),
        (2, downgraded_at, None),
    ]
    offsets = {
        1: -720 * HOUR - TICK,
        2: -720 * HOUR,
        4: -TICK,
        8: 0 * HOUR,
        16: 720 * HOUR - TICK,
        32: 720 * HOUR,
    }
    run_query = given(
        user_snapshots=[version("u1", *interval) for interval in intervals],
        raw_transactions=[
            make_payment(f"t{usd}", NOON + offset, usd)
            for usd, offset in offsets.items()
        ],
    )
    assert run_query("kyc_level_spells") == [
        ("u1", 1, 1, None, started_at, NOON, 2),
        ("u1", 2, 3, 1, NOON, downgraded_at, 1),
        ("u1", 3, 2, 3, downgraded_at, at("9999-12-31"), 1),
    ]
    assert run_query("kyc_transition_matrix") == [
        (MARCH, 1, 3, 1, 1, 60),
        (APRIL, 3, 2, 1, 1, 30.5),
    ]
    assert run_query("kyc_upgrade_impact") == [("u1", NOON, 1, 3, 2, 2, 6, 24)]
    assert [
        (as_of.month, level)
        for as_of, level, _ in run_query("kyc_month_end_population")
    ] == [
        *((month, 1) for month in (1, 2, 3)),
        *((4, 3), (5, 2)),
    ]


def test_kyc_limit_uses_rolling_24_hours_and_temporary_limit_takes_precedence(given):
    payments = {
        "opens": (0, 60),
        "reaches": (1, 40),
        "crosses": (2, 1),
        "stays": (3, None),
        "a day on": (24, 5),
    }
    payments |= {"banned": (48, 1), "ban over": (49, 1)}
    run_query = given(
        raw_transactions=[
            make_payment(txn_id, NOON + hours * HOUR, usd)
            for txn_id, (hours, usd) in payments.items()
        ],
        kyc_limits=[
            (1, 100, NOON, None),
            (1, 500, NOON, None),
            (1, 0, NOON + 48 * HOUR, NOON + 49 * HOUR),
        ],
    )
    assert run_query(
        "kyc_limit_breaches", "txn_id", "usd_24h", "excess_usd", "crosses_limit"
    ) == [
        ("banned", 1, 1, True),
        ("crosses", 101, 1, True),
        ("stays", 101, 1, False),
    ]


def test_price_series_with_a_gap(given):
    closes = {0: 1, 1: 2, 2: 8, 3: 0, 5: 4}
    rates = [
        make_candle("AAA", NOON + hour * HOUR, close) for hour, close in closes.items()
    ]
    run_query = given(
        raw_rates=[
            *rates,
            make_candle("BBB", NOON + HOUR, 3, "AAA"),
            make_candle("BBB", NOON + HOUR, 2, "CCC"),
        ]
    )
    assert run_query("rate_gap_ranges") == [
        ("AAA", NOON + 3 * HOUR, NOON + 5 * HOUR, 2)
    ]
    assert [row[2:] for row in run_query("rates_forward_fill")] == [
        (1, 0),
        (2, 0),
        (8, 0),
        (8, 1),
        (8, 2),
        (4, 0),
    ]
    assert run_query("daily_candles")[0] == ("AAA", "USDT", MARCH, 1, 8, 0, 4, 5, 5)
    log_return = math.log(2)
    volatility = pytest.approx(math.log(2) / math.sqrt(2))
    assert [row[2:] for row in run_query("rate_rolling_volatility")] == [
        (None, 0, None),
        (pytest.approx(log_return), 1, None),
        (pytest.approx(2 * log_return), 2, volatility),
        (None, 2, volatility),
    ]
    cross_rates = [
        row[1:] for row in run_query("cross_rate_paths") if row[0] == NOON + HOUR
    ]
    assert cross_rates == [
        ("AAA", 1, "USDT", 2),
        ("BBB", 2, "AAA", 6),
        ("CCC", 3, "BBB", 3),
    ]


def test_correlation_is_null_for_constant_returns(given):
    def get_closes(hour):
        return {
            "AAA": 11**hour * 10 ** (25 - hour),
            "BBB": 2 + hour % 2,
            "CCC": 3 - hour % 2,
        }

    rates = [
        make_candle(currency, NOON + hour * HOUR, close)
        for hour in range(26)
        for currency, close in get_closes(hour).items()
    ]
    assert given(raw_rates=rates)("currency_return_correlation") == [
        ("AAA", "BBB", 25, None),
        ("AAA", "CCC", 25, None),
        ("BBB", "CCC", 25, pytest.approx(-1)),
    ]


def test_cost_basis_preserves_precision_for_large_amounts(given):
    lot_quantity = Decimal(f"{9 * 10**27}.0000000003")
    sold_quantity = Decimal(f"{9 * 10**27}.0000000001")
    trades = [
        make_transaction("buy", NOON, gets=(lot_quantity, "AAA")),
        make_transaction(
            "sell", NOON + HOUR, pays=(sold_quantity, "AAA"), gets=(4, "USDT")
        ),
    ]
    run_query = given(
        raw_transactions=[
            *trades,
            make_transaction("buy again", NOON + 2 * HOUR, gets=(sold_quantity, "AAA")),
        ]
    )
    assert run_query("fifo_cost_basis") == [
        ("u1", "AAA", sold_quantity, 0, lot_quantity, 4, pytest.approx(1))
    ]


def test_classifies_changes_between_user_extracts(given):
    previous = {
        "gone": (1, NOON),
        "edited": (1, NOON),
        "stale": (1, NOON),
        "silent": (1, NOON),
        "same": (1, NOON),
    }
    current = {
        "new": (0, NOON),
        "edited": (1, NOON + TICK),
        "stale": (2, NOON - TICK),
        "silent": (3, NOON),
    }
    exports = {"2025-04-01": previous, "2025-04-02": current | {" same": (1, NOON)}}
    extracts = [
        (day, user, level, None, updated_at)
        for day, profiles in exports.items()
        for user, (level, updated_at) in profiles.items()
    ]
    assert [
        row[1:] for row in given(user_extracts=extracts)("user_extract_changes")
    ] == [
        ("edited", "updated", 1, 1),
        ("gone", "removed", 1, None),
        ("new", "added", None, 0),
        ("silent", "silent", 1, 3),
        ("stale", "stale", 1, 2),
    ]


def test_data_quality_audits_detect_each_defect(given):
    excluded = [
        make_payment("early", "2023-01-01", 1),
        make_payment("timeless", None, 1),
    ]
    excluded += [
        make_payment(str(user), NOON, 1, user) for user in (None, "stranger", "u2")
    ]
    run_query = given(
        raw_users=[("u1", 1, None, NOON), (" u1", 2, None, None)],
        raw_transactions=[*[make_payment("twice", NOON, 5)] * 2, *excluded],
        raw_rates=[
            *[make_candle("USDT", NOON, 1)] * 2,
            make_candle("BBB", NOON + MINUTE, 0),
        ],
        user_snapshots=[
            version("u1", 1, "2024-01-01"),
            version("u1", 1, "2024-06-01"),
            version("u2", None, NOON),
        ],
    )
    assert run_query("dq_duplicate_keys") == [
        ("stg_transactions", "twice", 2, 1),
        ("stg_users", "u1", 2, 2),
    ]
    assert run_query("dq_orphan_transactions", "user_id", "in_history") == [
        ("stranger", False),
        ("u2", True),
    ]
    assert [row[3:] for row in run_query("dq_rate_defects")] == [
        ("non_positive_close", 1),
        ("off_hour", 1),
        ("repeated", 2),
    ]
    assert run_query("dq_snapshot_integrity") == [("u1", 2, 2, 0, 2)]
    assert dict(run_query("fact_exclusion_audit", "txn_id", "reason")) == {
        "None": "null_user",
        "timeless": "null_time",
        "stranger": "no_history",
        "early": "no_version",
        "u2": "null_level",
    }
    assert run_query("daily_layer_reconciliation")[-1] == (MARCH, 5, 10, 1, 5, 9, 26, 5)
    profile = {row[:2]: row[2:] for row in run_query("source_profile")}
    assert profile["raw_users", "user_id"] == (2, 0, 2, None, None)
    assert profile["raw_users", "updated_at"] == (2, 1, 1, NOON, (60 * 24 + 14) * 3600)


def test_velocity_alert_requires_five_distinct_transactions_in_under_ten_minutes(given):
    midnight = NOON + 12 * HOUR
    last_offsets = {"u1": 5 * MINUTE - TICK, "u2": 5 * MINUTE}
    offsets = {
        user: [-5 * MINUTE, -MINUTE, 0 * MINUTE, MINUTE, last_offset]
        for user, last_offset in last_offsets.items()
    }
    trades = [
        make_transaction(f"t{n}", midnight + offset, user)
        for user in offsets
        for n, offset in enumerate(offsets[user])
    ]
    start = midnight - 5 * MINUTE
    end = midnight + 5 * MINUTE
    assert given(raw_transactions=trades * 2)("stream_velocity_alerts") == [
        ("u1", start, end, 5, start, end - TICK)
    ]


def test_settlement_matches_outcome_within_24_hours_after_pending_event_inclusive(
    given,
):
    delays = {
        "at once": 0 * HOUR,
        "before": -TICK,
        "in a day": 24 * HOUR,
        "late": 24 * HOUR + TICK,
    }
    events = [(NOON, txn_id, "pending") for txn_id in delays]
    events += [(NOON + delay, txn_id, "failed") for txn_id, delay in delays.items()]
    changes = [
        (n, ts, *make_transaction(txn_id, NOON, status=status))
        for n, (ts, txn_id, status) in enumerate(events)
    ]
    assert given(transaction_changes=changes)(
        "stream_settlement_times", "txn_id", "outcome", "wait_seconds"
    ) == [
        ("at once", "failed", 0),
        ("before", "unsettled", None),
        ("in a day", "failed", 86_400),
        ("late", "unsettled", None),
    ]
