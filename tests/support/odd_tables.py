"""Generate a small, complete set of input tables consisting mostly of edge cases.

All data is synthetic, including the malformed payloads and lines. Values are sampled from short lists,
so ties, duplicates and boundary values are common. The data is skewed: one user has a third of the rows.
"""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from random import Random

from tallyhouse.sources.schemas import RATES_SCHEMA

HOUR = timedelta(hours=1)
# Three high-activity days spanning a month and quarter boundary.
START, HOURS = datetime(2025, 3, 30), 72

USERS = ["u1"] * 7 + [
    "u2",
    " u2 ",
    "u3",
    "u3\t",
    "u4",
    "u5",
    "u6",
    "U1",
    "",
    "  ",
    "ｕ",
    "\U0001f600",
    None,
]
STATUSES = ["completed"] * 10 + [
    " completed",
    "Completed",
    "failed",
    "failed",
    "cancelled",
    "pending",
    "",
    None,
]
CURRENCIES = (
    ["USDT"] * 7
    + ["AAA"] * 6
    + ["BBB", "BBB", "CCC", "DDD", "ZZZ", " AAA", "usdt", "", None]
)
AMOUNTS = (
    ["1"] * 6
    + ["2"] * 3
    + ["3.5", "0", "-1", "0.0000005", "0.0000000001", "12345.6789012345", None]
)
LEVELS = [0, 1, 1, 2, 2, 3, 4, -1, 9, None]
PAIRS = [
    *((base, "USDT") for base in ("USDT", "AAA", "BBB")),
    *(
        ("CCC", "AAA"),
        ("CCC", "BBB"),
        ("AAA", "CCC"),
        ("CCC", "DDD"),
        ("EEE", "DDD"),
        ("USDT", "FFF"),
        ("XXX", "YYY"),
    ),
]

ERASURE_REQUESTS = [
    *((user, START) for user in ("u1", "u1", " u2", "", "gone", "nobody", None)),
    *(("u3", "2025-05-01 02:00"), ("u4", "2025-05-01 02:00:00.000001"), ("u5", None)),
]

_RATE_CSV_ROW = "2025-03-30T10:00:00Z,1.5,2,1,1.75,10,2025-03-30 10:59:59.999,17.5,3,4,7,0,AAAUSDT,AAA,USDT"
CSV_FILES = {
    "users_1.csv": [
        "user_id,kyc_level,created_at,updated_at",
        "u1,2,2024-02-29T10:00:00Z,2025-01-01 00:00:00.123456+05:30",
        '" u,""2"" ",-7,"",',
        ",,,",
        "",
        " ",
        "u3,1,2023-02-29T10:00:00Z,",
        "u4,2147483648,,",
        "u5,1.0,,",
        "u6, 1,,",
        '"u7,1,,',
        'u"8,1,,',
        "u9,1,,,",
    ],
    "users_2.csv": ["user_id,kyc_level,created_at,updated_at"],
    "transactions_1.csv": [
        "txn_id,user_id,status,source_currency,destination_currency,created_at,source_amount,destination_amount",
        *["t1,u1,completed,USDT,AAA,2025-03-30T10:00:00-08:00,1.00000000005,-2.5E+3"]
        * 2,
        "t2,u1,completed,USDT,AAA,2025-03-30T24:00:00Z,1,1",
        "t3,u1,completed,USDT,AAA,2025-03-30,1,1",
        "t4,u1,completed,USDT,AAA,,1e28,1",
        "t5,u1,completed,USDT,AAA,,NaN,1",
        't6,u1,completed,USDT,AAA,,"1,000",1',
        "t7,u1",
    ],
    "rates_1.csv": [
        ",".join(RATES_SCHEMA.names),
        _RATE_CSV_ROW,
        _RATE_CSV_ROW.replace(",3,", ",three,"),
        _RATE_CSV_ROW + ",extra",
    ],
    "notes.csv": ["a", "b"],
    "users_1.csv.bak": ["header", "u1,1,,"],
}


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    return {
        "raw_transactions": _add_duplicates(
            rng,
            [_random_transaction(rng) for _ in range(900)]
            + _random_transaction_burst(rng),
        ),
        "raw_users": _add_duplicates(rng, [_random_profile(rng) for _ in range(14)]),
        "raw_rates": _add_duplicates(rng, _rates(rng)),
        "user_snapshots": _add_duplicates(
            rng, [_random_snapshot_version(rng) for _ in range(110)]
        ),
        "user_extracts": [
            (datetime(2025, 4, day, 2), *_random_profile(rng))
            for day in (25, 26, 28, 30)
            for _ in range(16)
        ],
        "transaction_changes": _add_duplicates(
            rng, [_random_change_event(rng, change_id) for change_id in range(150)]
        ),
        "exchange_listings": _make_listings(),
        "candle_pages": _random_candle_pages(rng),
        "rate_file_lines": _to_file_line_rows(_random_rate_files(rng)),
        "csv_lines": _to_file_line_rows(CSV_FILES),
        "kyc_limits": _add_duplicates(rng, [_random_limit(rng) for _ in range(80)]),
        "erasure_requests": _add_duplicates(
            rng,
            [
                (request_id, *request)
                for request_id, request in enumerate(ERASURE_REQUESTS)
            ],
        ),
    }


def _random_timestamp(rng: Random) -> datetime | None:
    if rng.random() < 0.04:
        return None
    if rng.random() < 0.3:
        return START + timedelta(
            days=rng.choice([-120, -90, -89, -60, -30, -29, -7, 2, 30])
        )
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 0, 1, -1]))
    return START + rng.randrange(2 * HOURS) * HOUR / 2 + jitter


def _random_transaction(rng: Random, ids: int = 3000) -> tuple:
    txn_id = rng.choice(
        [f"t{rng.randrange(ids)}"] * 25 + [f" t{rng.randrange(40)} ", "", None]
    )
    string_fields = [
        rng.choice(options) for options in (USERS, STATUSES, CURRENCIES, CURRENCIES)
    ]
    return (
        txn_id,
        *string_fields,
        _random_timestamp(rng),
        rng.choice(AMOUNTS),
        rng.choice(AMOUNTS),
    )


def _random_transaction_burst(rng: Random) -> list[tuple]:
    """Generate one user's equal-amount swaps in both directions around midnight, with tied timestamps."""
    timestamps = [
        START + 24 * HOUR + timedelta(minutes=2.5 * rng.randrange(-8, 8))
        for _ in range(60)
    ]
    return [
        (f"b{n}", "u1", "completed", *rng.sample(["USDT", "AAA"], 2), ts, 1, 1)
        for n, ts in enumerate(timestamps)
    ]


def _random_change_event(rng: Random, change_id: int) -> tuple:
    txn_id, user, status, *rest = _random_transaction(rng, ids=40)
    arrived_at = (
        datetime(2025, 5, 1)
        + rng.randrange(6) * 12 * HOUR
        + timedelta(microseconds=rng.choice([0, 0, 1]))
    )
    return (
        change_id,
        arrived_at,
        txn_id,
        user,
        rng.choice([status, status, "pending"]),
        *rest,
    )


def _random_profile(rng: Random) -> tuple:
    return (
        rng.choice(USERS),
        rng.choice(LEVELS),
        _random_timestamp(rng),
        rng.choice([_random_timestamp(rng), START + 48 * HOUR]),
    )


def _random_snapshot_version(rng: Random) -> tuple:
    user = rng.choice([*USERS[:-4], None, "gone"])
    updated_at = _random_timestamp(rng)
    valid_from = rng.choice([updated_at] * 8 + [_random_timestamp(rng)])
    valid_to = rng.choice(
        [
            None,
            None,
            _random_timestamp(rng),
            _random_timestamp(rng),
            valid_from,
            datetime(2025, 4, 1),
            datetime(1900, 1, 1),
        ]
    )
    return (
        user,
        rng.choice(LEVELS),
        _random_timestamp(rng),
        updated_at,
        _random_timestamp(rng) or START,
        valid_from,
        valid_to,
    )


def _random_limit(rng: Random) -> tuple:
    return (
        rng.choice(LEVELS),
        rng.choice([0, 2, "3.5", 10, None]),
        _random_timestamp(rng),
        rng.choice([None, _random_timestamp(rng)]),
    )


def _rates(rng: Random) -> list[tuple]:
    rows = []
    for base, quote in [
        *PAIRS,
        (" BBB", "USDT "),
        (None, "USDT"),
        ("AAA", "usdt"),
        ("AAA", None),
    ]:
        # End the BBB series early so its last price becomes too stale to use.
        for hour in range(40 if base and "BBB" in base else HOURS):
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2, 3])):
                open_time = rng.choice(
                    [START + hour * HOUR] * 30 + [_random_timestamp(rng)]
                )
                valid_prices = [
                    1 if base == quote else Decimal(rng.randrange(90, 110)) / 64
                    for _ in range(4)
                ]
                prices = [
                    rng.choice([price] * 25 + [None, 0, -2]) for price in valid_prices
                ]
                volume = rng.choice([1, 2, None])
                rows.append(
                    (
                        open_time,
                        *prices,
                        volume,
                        open_time,
                        1,
                        1,
                        1,
                        1,
                        0,
                        f"{base}{quote}",
                        base,
                        quote,
                    )
                )
    return rows


def _make_listings() -> list[tuple]:
    def make_entry(base, symbol, status="TRADING", quote="USDT"):
        return {
            "symbol": symbol,
            "status": status,
            "baseAsset": base,
            "quoteAsset": quote,
            "filters": [{"a": 1}],
        }

    entries = [
        *(
            make_entry("AAA", "OLDUSDT"),
            make_entry("AAA", "AAAUSDT"),
            make_entry("AAA", None),
            make_entry(None, "NONEUSDT"),
        ),
        *(
            make_entry("BBB", "BBBUSDT"),
            make_entry("CCC", "CCCUSDT", "BREAK"),
            make_entry("CCC", "CCCAAA", quote="AAA"),
        ),
        *(
            make_entry("DDD", "DDDUSDT"),
            make_entry("ZZZ", "BBBUSDT"),
            {"symbol": "BARE"},
            None,
            7,
        ),
    ]
    full_payload = json.dumps({"timezone": "UTC", "symbols": entries})
    payloads = [
        json.dumps({"symbols": entries[:1]}),
        full_payload,
        '{"code":-1}',
        full_payload[:-9],
        None,
        '{"symbols":3}',
    ]
    return [
        (listing_id, START + listing_id // 2 * HOUR, payload)
        for listing_id, payload in enumerate(payloads)
    ]


def _random_candle(rng: Random) -> list:
    open_ms = (
        int((START + rng.randrange(HOURS) * HOUR).replace(tzinfo=UTC).timestamp())
        * 1000
    )
    ohlcv = [
        rng.choice(
            ["1.5", "1.25", 2, 0.75, "2e-3", "0", "", "n/a", "NaN", "1e40", None]
        )
        for _ in range(5)
    ]
    open_time = rng.choice(
        [open_ms] * 12 + [str(open_ms), open_ms + 1, 0, None, "soon", 1.5]
    )
    candle = [
        open_time,
        *ohlcv,
        open_ms + 3_599_999,
        "1",
        rng.choice([3, "3", 2**31, 2.5]),
        "1",
        "1",
        "0",
    ]
    return rng.choice([candle] * 10 + [candle[:6], [*candle, 1], []])


def _random_candle_pages(rng: Random) -> list[tuple]:
    pages = [
        json.dumps(
            [_random_candle(rng) for _ in range(20)], indent=rng.choice([None, 1])
        )
        for _ in range(12)
    ]
    pages += [
        None,
        "",
        "[]",
        '{"code":-1121}',
        "<html>busy</html>",
        pages[0][:-30],
        pages[0] + "]",
        "[1,2]",
    ]
    symbols = ["AAAUSDT", "AAAUSDT", "BBBUSDT", "CCCUSDT", "aaausdt", "USDTUSDT"]
    return [
        (page_id, rng.choice(symbols), START + rng.randrange(3) * HOUR, page)
        for page_id, page in enumerate(pages)
    ]


def _random_rate_files(rng: Random) -> dict[str, list[str]]:
    def random_json_line() -> str:
        names = [
            rng.choice(["AAA", ' A,"B" ', "", "two\nlines", "back\\slash", None])
            for _ in range(3)
        ]
        fields = [
            *zip(RATES_SCHEMA.names[:12], _random_candle(rng)),
            *zip(RATES_SCHEMA.names[12:], names),
            ("extra", [1]),
        ]
        return json.dumps(dict(rng.sample(fields, len(fields) - 1)))

    lines = [random_json_line() for _ in range(40)]
    malformed_lines = [
        "",
        "{}",
        "null",
        "[]",
        f"[{lines[0]}]",
        lines[0][:-1],
        lines[0] + " x",
        "{'symbol': 'A'}",
        lines[0],
    ]
    return {
        "AAA_rates.json": lines,
        "BBB_rates.json": malformed_lines,
        "AAA_rates.json.tmp": lines,
        "C_RATES.JSON": lines,
    }


def _to_file_line_rows(files: dict[str, list[str]]) -> list[tuple]:
    return [
        (name, line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]


def _add_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(rows, len(rows))
