"""Helpers for building small input tables from plain Python values."""

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.operators.skew import HOT_KEY_ROWS_SETTING
from tallyhouse.sources.schemas import CSV_EXPORT_SCHEMAS, INPUT_SCHEMAS

# Force small inputs through the large-scale code paths: hot-key slicing and shuffle joins.
LARGE_SCALE_SETTINGS = {
    HOT_KEY_ROWS_SETTING: "6",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def at(text: str) -> datetime:
    """Parse an ISO timestamp with no time zone into a naive datetime, matching what Spark returns."""
    return datetime.fromisoformat(text)


def parse_utc(text: str) -> datetime:
    """Parse an ISO timestamp as UTC."""
    return at(text).replace(tzinfo=UTC)


def make_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with an input table's schema. Timestamps and decimals may be given as strings."""
    schema = to_arrow_schema(INPUT_SCHEMAS[table_name])
    records = [
        {
            field.name: _coerce_value(value, field.type)
            for field, value in zip(schema, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame with an input table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_landing_tables(landing_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Append a Parquet file to each named table in the landing directory and return the directory path."""
    for name, rows in tables.items():
        table_dir = landing_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(landing_dir)


def write_exports(landing_dir: Path, **lines: Sequence[str]) -> str:
    """Create a landing directory with one CSV file per export, containing its header and any given lines."""
    landing_dir.mkdir()
    for name, schema in CSV_EXPORT_SCHEMAS.items():
        (landing_dir / f"{name}.csv").write_text(
            "\n".join([",".join(schema.names), *lines.get(name, [])])
        )
    return str(landing_dir)


def make_transaction(
    txn_id, created_at, user="u1", pays=(1, "USDT"), gets=(1, "AAA"), status="completed"
) -> tuple:
    """Build a ``raw_transactions`` row."""
    return txn_id, user, status, pays[1], gets[1], created_at, pays[0], gets[0]


def make_candle(base, open_time, close, quote="USDT") -> tuple:
    """Build a ``raw_rates`` row with identical OHLC prices."""
    return (
        open_time,
        close,
        close,
        close,
        close,
        1,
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


def make_listing(*bases: str) -> tuple:
    """Build an ``exchange_listings`` row with a USDT trading pair for each base currency."""
    pairs = [
        {
            "symbol": f"{base}USDT",
            "status": "TRADING",
            "baseAsset": base,
            "quoteAsset": "USDT",
        }
        for base in bases
    ]
    return 1, "2025-01-01", json.dumps({"symbols": pairs})


def page(page_id, base, fetched_at, closes: dict) -> tuple:
    """Build a ``candle_pages`` row from a mapping of candle open times to close prices."""
    closes_by_open_ms = {
        int(parse_utc(str(open_time)).timestamp()) * 1000: close
        for open_time, close in closes.items()
    }
    candles = [
        [open_ms, *[close] * 4, 1, open_ms + 3_599_999, 1, 1, 1, 1, 0]
        for open_ms, close in closes_by_open_ms.items()
    ]
    return page_id, f"{base}USDT", fetched_at, json.dumps(candles)


def version(user, level, valid_from, valid_to=None) -> tuple:
    """Build a ``user_snapshots`` row."""
    return (
        user,
        level,
        "2024-01-01",
        valid_from,
        valid_from or "2024-01-01",
        valid_from,
        valid_to,
    )


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _coerce_value(value: object, data_type: pa.DataType) -> object:
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    return (
        at(value)
        if isinstance(value, str) and pa.types.is_timestamp(data_type)
        else value
    )
