"""Tests for valuation, KYC history, fact table and mart logic, using small inputs with known results."""

from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import pytest

from tallyhouse.models.catalog import MODELS, RunParameters, get_models_by_tag
from tallyhouse.models.dataset import Dataset
from tallyhouse.models.fact import transaction_fact
from tests.support.compare import assert_same_rows, compute_expected_rows
from tests.support.tables import (
    at,
    make_candle,
    write_landing_tables,
    make_transaction,
    values,
    version,
)

NOON = "2025-01-15 12:00"
LATER = "2025-01-15 12:59:59.999999"
VERIFIED_USER_HISTORY = [version("u1", 1, "2024-01-01")]


@pytest.fixture
def dataset(spark, tmp_path):
    def build_dataset(
        transactions=(),
        rates=(),
        snapshots=VERIFIED_USER_HISTORY,
        users=(),
        **parameters,
    ):
        tables = {
            "raw_transactions": transactions,
            "raw_rates": rates,
            "user_snapshots": snapshots,
            "raw_users": users,
        }
        return Dataset(
            spark,
            write_landing_tables(tmp_path, **tables),
            parameters=RunParameters(**parameters),
        )

    return build_dataset


def test_staging_trims_only_spaces(dataset):
    users = [
        (user_id, 1, None, None) for user_id in ("  a ", "\tb", "c\u00a0", "   ", None)
    ]
    assert values(dataset(users=users)["stg_users"], "user_id") == [
        (None,),
        ("",),
        ("\tb",),
        ("a",),
        ("c\u00a0",),
    ]


def test_valuation_tries_source_rate_then_destination_rate_then_usdt_amount(dataset):
    rates = [
        make_candle("AAA", NOON, "0.7898"),
        make_candle("BBB", NOON, 4),
        make_candle("NIL", NOON, None),
        make_candle("ZERO", NOON, 0),
    ]
    cases = {
        ((100, "AAA"), (8, "BBB")): ("126.614333", "calculated_via_rate"),
        ((100, "???"), (8, "BBB")): ("2", "calculated_via_rate"),
        ((100, "USDT"), (8, "BBB")): ("2", "calculated_via_rate"),
        ((100, "NIL"), (8, "BBB")): ("100", "calculated_via_rate"),
        ((100, "ZERO"), (8, "BBB")): ("100", "calculated_via_rate"),
        (("0.0000005", "USDT"), (8, "???")): ("0.000001", "direct_usdt"),
        ((None, "AAA"), (8, "USDT")): ("8", "direct_usdt"),
        ((None, "AAA"), (8, "BBB")): (None, "unknown"),
        ((None, "USDT"), (8, "USDT")): (None, "unknown"),
        ((100, "aaa"), (8, None)): (None, "unknown"),
    }
    data = dataset(
        [
            make_transaction(str(n), LATER, pays=source, gets=destination)
            for n, (source, destination) in enumerate(cases)
        ],
        rates,
    )
    valuations = values(
        data["int_transactions_with_usd"],
        "txn_id",
        "usd_value_estimated",
        "usd_calculation_method",
    )
    assert [row[1:] for row in valuations] == [
        (usd and Decimal(usd), method) for usd, method in cases.values()
    ]


def test_usd_values_keep_exact_precision_at_any_magnitude(dataset):
    rng = Random(1)
    with localcontext(prec=100, rounding=ROUND_HALF_UP):
        numbers = [
            Decimal(rng.randrange(1, 10 ** rng.randrange(1, 39))).scaleb(-10)
            for _ in range(600)
        ]
        cases = [
            (amount * rng.choice([1, -1]), close)
            for amount, close in zip(numbers[::2], numbers[1::2])
        ]
        products = [
            amount * (1 / close).quantize(Decimal("1e-27")) for amount, close in cases
        ]
        expected = [
            usd.quantize(Decimal("1e-6")) if abs(usd) < 10**32 else None
            for usd in products
        ]
    data = dataset(
        [
            make_transaction(f"{n:03}", NOON, pays=(amount, f"C{n}"))
            for n, (amount, _) in enumerate(cases)
        ],
        [make_candle(f"C{n}", NOON, close) for n, (_, close) in enumerate(cases)],
    )
    assert None in expected
    assert [
        usd
        for _, usd in values(
            data["int_transactions_with_usd"], "txn_id", "usd_value_estimated"
        )
    ] == expected


def test_direct_rate_mode_with_custom_stablecoin(dataset):
    rates = [make_candle("AAA", NOON, "0.8", quote="USDC"), make_candle("AAA", NOON, 5)]
    transactions = [
        make_transaction("t1", NOON, pays=(100, "AAA")),
        make_transaction("t2", NOON, pays=(7, "USDC"), gets=(1, "???")),
    ]
    fact_df = dataset(transactions, rates, usdt="USDC", rate_mode="direct")[
        "fct_transactions"
    ]
    assert values(fact_df, "txn_id", "usd_value_estimated") == [("t1", 80), ("t2", 7)]


def test_duplicate_rates_fan_out_valuations_and_fact_keeps_minimum_value(
    dataset, tmp_path
):
    close_prices = [
        1,
        2,
        2,
        4,
        -8,
        "0.0000000001",
        "-0.0000000001",
        "-0.00001",
        "-0.001",
    ]
    amounts = [8, -8, 0, None, "1e26", "-1e26", "9e27"]
    transactions = [
        make_transaction(str(n), NOON, pays=(amount, "AAA"), gets=(3, "USDT"))
        for n, amount in enumerate(amounts)
    ]
    data = dataset(
        transactions, [make_candle("AAA", NOON, close) for close in close_prices]
    )
    valued_df = data["int_transactions_with_usd"]
    expected = compute_expected_rows("fct_transactions", tmp_path)
    assert valued_df.count() == len(close_prices) * len(amounts)
    assert_same_rows(data["fct_transactions"], expected)
    assert_same_rows(
        transaction_fact(valued_df, data["int_user_kyc_history"]), expected
    )


def test_kyc_history_is_contiguous_skips_voided_rows_and_stays_open_after_deletion(
    dataset,
):
    snapshots = [
        version("u1", 1, "2025-01-01", "2025-01-05"),
        version("u1", 9, "2025-01-07", "1900-01-01"),
        version("u1", 2, "2025-01-10", "2025-02-01"),
    ]
    assert values(dataset(snapshots=snapshots)["int_user_kyc_history"]) == [
        ("u1", 1, at("2025-01-01"), at("2025-01-10"), False, 1),
        ("u1", 2, at("2025-01-10"), at("9999-12-31"), True, 2),
    ]


def test_fact_uses_point_in_time_kyc_level_and_drops_transactions_without_one(dataset):
    snapshots = [
        version("u1", level, f"2025-01-{day}")
        for level, day in ((1, 10), (2, 20), (None, 30))
    ]
    transactions = [
        make_transaction("before the first", "2025-01-09 23:59:59.999999"),
        make_transaction("at the start", "2025-01-10"),
        make_transaction("just before the end", "2025-01-19 23:59:59.999999"),
        make_transaction("at the end", "2025-01-20"),
        make_transaction("without a level", "2025-01-30"),
        make_transaction("without a time", None),
        make_transaction("unknown user", "2025-01-15", user="u2"),
        *(
            make_transaction("repeated", time)
            for time in ("2025-01-11", "2025-01-21", "2025-01-31")
        ),
    ]
    fact_df = dataset(transactions, snapshots=snapshots)["fct_transactions"]
    expected = [
        ("at the end", 2),
        ("at the start", 1),
        ("just before the end", 1),
        ("repeated", 2),
    ]
    assert values(fact_df, "txn_id", "historical_kyc_level") == expected


def test_daily_volume_is_null_only_when_all_rows_are_completed_with_null_value(dataset):
    transactions = [
        make_transaction("t1", "2025-01-01", pays=(1, "???")),
        make_transaction("t2", "2025-01-02", status="failed"),
        *(
            make_transaction(f"t3{n}", "2025-01-03", pays=(amount, "USDT"))
            for n, amount in enumerate([1, 1, 0, None])
        ),
    ]
    mart_df = dataset(transactions)["agg_daily_transactions"].drop(
        "source_currency", "destination_currency"
    )
    expected = [(1, 1, None, None), (1, 0, 0, None), (4, 4, 2, Decimal("0.6666666667"))]
    assert [row[1:] for row in values(mart_df)] == expected


def test_models_are_in_topological_order():
    names = list(MODELS)
    assert all(
        upstream not in names[index:]
        for index, name in enumerate(names)
        for upstream in MODELS[name].inputs
    )


def test_rejects_invalid_parameters_and_tags():
    for invalid_kwargs in ({"run_time": at("2025-01-01")}, {"rate_mode": "market"}):
        with pytest.raises(ValueError):
            RunParameters(**invalid_kwargs)
    with pytest.raises(ValueError, match="aggregation"):
        get_models_by_tag("aggregate")
