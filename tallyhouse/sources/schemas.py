"""Explicit schemas for all inputs. Schema inference is never used."""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tallyhouse.functions.money import AMOUNT, USD

TEXT = StringType()
TIME = TimestampType()
INT = IntegerType()
LONG = LongType()


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


USERS_SCHEMA = StructType(
    _fields(user_id=TEXT, kyc_level=INT, created_at=TIME, updated_at=TIME)
)

TRANSACTIONS_SCHEMA = StructType(
    _fields(
        txn_id=TEXT,
        user_id=TEXT,
        status=TEXT,
        source_currency=TEXT,
        destination_currency=TEXT,
        created_at=TIME,
        source_amount=AMOUNT,
        destination_amount=AMOUNT,
    )
)

TRANSACTION_COLUMNS = TRANSACTIONS_SCHEMA.fieldNames()

# The twelve fields of an hourly candle, in the order returned by the market API.
CANDLE_SCHEMA = StructType(
    _fields(
        open_time=TIME,
        open=AMOUNT,
        high=AMOUNT,
        low=AMOUNT,
        close=AMOUNT,
        volume=AMOUNT,
        close_time=TIME,
        quote_asset_volume=AMOUNT,
        number_of_trades=INT,
        taker_buy_base_asset_volume=AMOUNT,
        taker_buy_quote_asset_volume=AMOUNT,
        ignore=INT,
    )
)

RATES_SCHEMA = StructType(
    [*CANDLE_SCHEMA, *_fields(symbol=TEXT, base_currency=TEXT, quote_currency=TEXT)]
)

USER_SNAPSHOTS_SCHEMA = StructType(
    [
        *USERS_SCHEMA,
        *_fields(loaded_at=TIME, snapshot_valid_from=TIME, snapshot_valid_to=TIME),
    ]
)

FILE_LINES_SCHEMA = StructType(_fields(file_name=TEXT, line_no=LONG, line=TEXT))

# The tables of an input folder, each stored as NAME.parquet.
INPUT_SCHEMAS = {
    "raw_users": USERS_SCHEMA,
    "raw_transactions": TRANSACTIONS_SCHEMA,
    "raw_rates": RATES_SCHEMA,
    "user_snapshots": USER_SNAPSHOTS_SCHEMA,
    "user_extracts": StructType([*_fields(extract_at=TIME), *USERS_SCHEMA]),
    "transaction_changes": StructType(
        [*_fields(change_id=LONG, arrived_at=TIME), *TRANSACTIONS_SCHEMA]
    ),
    "exchange_listings": StructType(
        _fields(fetch_id=LONG, fetched_at=TIME, payload=TEXT)
    ),
    "candle_pages": StructType(
        _fields(page_id=LONG, symbol=TEXT, fetched_at=TIME, payload=TEXT)
    ),
    "rate_file_lines": FILE_LINES_SCHEMA,
    "csv_lines": FILE_LINES_SCHEMA,
    "kyc_limits": StructType(
        _fields(kyc_level=INT, daily_limit_usd=USD, valid_from=TIME, valid_to=TIME)
    ),
    "erasure_requests": StructType(
        _fields(request_id=LONG, user_id=TEXT, requested_at=TIME)
    ),
}

# The exports that may arrive as CSV files named NAME.csv or NAME_*.csv.
CSV_EXPORT_SCHEMAS = {
    "transactions": TRANSACTIONS_SCHEMA,
    "users": USERS_SCHEMA,
    "rates": RATES_SCHEMA,
}
# Maps each raw input table to its CSV export.
RAW_TABLES = {f"raw_{export}": export for export in CSV_EXPORT_SCHEMAS}
