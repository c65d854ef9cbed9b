"""Staging models: cast types, trim strings and add a load timestamp. Rows are never filtered or deduplicated."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tallyhouse.sources import schemas


def clean(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns. Strings are trimmed of spaces, but not of other whitespace."""
    select_exprs = []
    for field in schema:
        cast_sql = f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
        value_sql = f"trim({cast_sql})" if field.dataType == StringType() else cast_sql
        select_exprs.append(f"{value_sql} AS `{field.name}`")
    return df.selectExpr(*select_exprs)


def stage_users(users: DataFrame, run_time: datetime) -> DataFrame:
    """Clean the users export and add ``loaded_at``."""
    return clean(users, schemas.USERS_SCHEMA).withColumn("loaded_at", F.lit(run_time))


def stage_transactions(transactions: DataFrame, run_time: datetime) -> DataFrame:
    """Clean the transactions and add ``loaded_at``."""
    return clean(transactions, schemas.TRANSACTIONS_SCHEMA).withColumn(
        "loaded_at", F.lit(run_time)
    )


def stage_rates(rates: DataFrame, run_time: datetime) -> DataFrame:
    """Clean the candles, add ``loaded_at``, rename prices to ``*_rate`` and drop the trade statistics."""
    price_cols = [
        F.col(price).alias(f"{price}_rate")
        for price in ("open", "high", "low", "close")
    ]
    pair_cols = ["symbol", "base_currency", "quote_currency"]
    loaded_at = F.lit(run_time).alias("loaded_at")
    return clean(rates, schemas.RATES_SCHEMA).select(
        "open_time", "close_time", *price_cols, "volume", *pair_cols, loaded_at
    )
