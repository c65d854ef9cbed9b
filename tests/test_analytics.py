"""Test reports with no reference SQL: cost basis against a FIFO lot queue, and estimates against exact counts."""

from collections import Counter, defaultdict, deque
from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.analytics import estimates, queries
from tests.support.compare import compute_expected_rows
from tests.support.tables import (
    LARGE_SCALE_SETTINGS,
    write_landing_tables,
    settings,
    make_transaction,
    values,
)


@pytest.fixture(params=["sample", "odd"])
def folder(request, spark, samples, odd_folder):
    with settings(spark, LARGE_SCALE_SETTINGS if request.param == "odd" else {}):
        yield odd_folder if request.param == "odd" else str(samples / "sf0.01")


def staged(landing_dir, *non_null_columns, status=None):
    rows = compute_expected_rows("stg_transactions", landing_dir).to_pylist()
    return [
        row
        for row in rows
        if status in (None, row["status"])
        and None not in map(row.get, non_null_columns)
    ]


def test_net_flow_preserves_38_digit_precision(spark, tmp_path):
    large_amount = Decimal("9876543210987654321098765432.1098765432")
    landing_dir = write_landing_tables(
        tmp_path,
        raw_transactions=[
            make_transaction(
                "t1", "2025-01-01", pays=(large_amount, "AAA"), gets=("1e-10", "AAA")
            )
        ],
    )
    expected_net = Decimal("-9876543210987654321098765432.1098765431")
    assert values(
        queries.currency_net_flow(spark, landing_dir),
        "sold",
        "net_flow",
        "cumulative_net",
    ) == [(large_amount, expected_net, expected_net)]


def test_cost_basis_does_not_match_sale_to_later_purchase(spark, tmp_path):
    trades = [
        make_transaction("t1", "2025-01-01", pays=(10, "USDT"), gets=(2, "AAA")),
        make_transaction("t2", "2025-01-02", pays=(4, "AAA"), gets=(40, "USDT")),
        make_transaction("t3", "2025-01-03", pays=(90, "USDT"), gets=(3, "AAA")),
        make_transaction("t4", "2025-01-03", pays=(1, "AAA"), gets=(35, "USDT")),
    ]
    cost_basis_df = queries.fifo_cost_basis(
        spark, write_landing_tables(tmp_path, raw_transactions=trades)
    )
    assert values(cost_basis_df) == [("u1", "AAA", 3, 2, 2, 20 + 35, 10 + 30)]


def test_cost_basis_matches_fifo_reference(spark, folder):
    trades = defaultdict(list)
    for row in compute_expected_rows("completed_trades", folder).to_pylist():
        paid, received = (
            (row[f"{side}_currency"], row[f"{side}_amount"])
            for side in ("source", "destination")
        )
        if None in (row["user_id"], *paid, *received) or min(paid[1], received[1]) <= 0:
            continue
        is_sale = received[0] == "USDT"
        if is_sale != (paid[0] == "USDT"):
            (currency, quantity), (_, usdt) = (
                (paid, received) if is_sale else (received, paid)
            )
            trades[row["user_id"], currency].append(
                (row["created_at"], is_sale, quantity, usdt)
            )
    expected = [
        (*position_key, *reference_cost_basis(sorted(trades[position_key])))
        for position_key in sorted(trades)
    ]
    assert values(queries.fifo_cost_basis(spark, folder)) == expected


def reference_cost_basis(trades):
    lots = deque()
    matched = unmatched = proceeds = cost = Decimal(0)
    for _, is_sale, quantity, usdt in trades:
        price = usdt / quantity
        if not is_sale:
            lots.append((quantity, price))
            continue
        while quantity and lots:
            lot_quantity, lot_price = lots.popleft()
            sold_quantity = min(lot_quantity, quantity)
            matched, proceeds, cost = (
                matched + sold_quantity,
                proceeds + sold_quantity * price,
                cost + sold_quantity * lot_price,
            )
            quantity -= sold_quantity
            if lot_quantity > sold_quantity:
                lots.appendleft((lot_quantity - sold_quantity, lot_price))
        unmatched += quantity
    approx_totals = [
        pytest.approx(float(total), rel=1e-9) for total in (proceeds, cost)
    ]
    return (
        matched,
        unmatched,
        sum(lot_quantity for lot_quantity, _ in lots),
        *approx_totals,
    )


def test_approx_active_users_within_five_percent_or_two_users(spark, folder):
    users_by_period = defaultdict(list)
    for row in staged(folder, "user_id", "created_at", status="completed"):
        day = row["created_at"].date()
        quarter = date(day.year, day.month - (day.month - 1) % 3, 1)
        for period in (
            ("day", day),
            ("month", day.replace(day=1)),
            ("quarter", quarter),
        ):
            users_by_period[period].append(row["user_id"])
    expected = [
        (*key, len(ids), pytest.approx(len(set(ids)), rel=0.05, abs=2))
        for key, ids in sorted(users_by_period.items())
    ]
    assert values(queries.approx_active_users(spark, folder)) == expected


def test_daily_sketch_stays_small_and_accurate_at_high_cardinality(spark):
    transactions_df = spark.range(500_000).selectExpr(
        "string(id) AS user_id", "'completed' AS status", "now() AS created_at"
    )
    sketches_df = estimates.daily_user_sketches(transactions_df)
    assert len(sketches_df.first().users) < 2**16
    assert estimates.estimate_active_users(
        sketches_df
    ).first().approx_users == pytest.approx(500_000, rel=0.03)


def test_approx_quantiles_are_observed_amounts_within_half_a_percentile(spark, folder):
    amounts_by_currency = defaultdict(list)
    for row in staged(folder, "source_currency", "source_amount", status="completed"):
        amounts_by_currency[row["source_currency"]].append(row["source_amount"])
    rows = values(queries.approx_amount_quantiles(spark, folder))
    assert [row[:2] for row in rows] == [
        (currency, percentile)
        for currency in sorted(amounts_by_currency)
        for percentile in (25, 50, 75, 90, 99)
    ]
    for currency, percentile, count, quantile in rows:
        amounts = amounts_by_currency[currency]
        assert count == len(amounts) and quantile in amounts
        assert (
            100 * sum(amount < quantile for amount in amounts)
            <= (percentile + 0.5) * count
        )
        assert (
            100 * sum(amount <= quantile for amount in amounts)
            >= (percentile - 0.5) * count
        )


def test_heavy_hitters_have_at_least_one_percent_of_monthly_transactions(spark, folder):
    rows = staged(folder, "user_id", "created_at")
    user_counts = Counter(
        (row["created_at"].date().replace(day=1), row["user_id"]) for row in rows
    )
    monthly_totals = Counter(month for month, _ in user_counts.elements())
    expected = [
        (month, user, monthly_totals[month], n)
        for (month, user), n in user_counts.items()
        if 100 * n >= monthly_totals[month]
    ]
    assert values(queries.heavy_hitter_users(spark, folder)) == sorted(expected)
