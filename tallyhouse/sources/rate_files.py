"""Read and write rate files: JSON lines per currency, and one CSV dataset for all currencies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyhouse.functions.parsing import parse_json_document, parse_json_value
from tallyhouse.sources.schemas import RATES_SCHEMA

# Names of the rates job's two exports, and the file paths relative to each export folder.
CURRENCY_EXPORT = "rates_by_currency"
CURRENCY_FILES = "currency=*/*.json"
CSV_EXPORT, CSV_FILE = "rates_csv", "rates.csv"

_TIMESTAMP_COLUMNS = ("open_time", "close_time")

# Standard quoting, preserved whitespace and millisecond timestamps make the round trip lossless.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
}
# Multiline quoted fields make CSV files unsplittable, so limit each file to what one task can handle.
_ROWS_PER_CSV_FILE = 1_000_000


def parse_rate_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` that is a JSON object into a typed rate. Missing or unparseable fields are null."""
    string_fields = ", ".join(f"`{name}`: string" for name in RATES_SCHEMA.fieldNames())
    parsed = lines.select(
        parse_json_document(F.col("line"), f"struct<{string_fields}>").alias("rate")
    )
    return parsed.select(
        *(
            parse_json_value(F.col(f"rate.{f.name}"), f.dataType).alias(f.name)
            for f in RATES_SCHEMA
        )
    )


def write_currency_files(rates: DataFrame, location: str) -> None:
    """Write rates as JSON lines partitioned by ``currency``, with timestamps in epoch milliseconds."""
    records = rates.withColumns(
        {name: F.unix_millis(name) for name in _TIMESTAMP_COLUMNS}
        | {"currency": F.col("base_currency")}
    )
    records.hint("rebalance", "currency").write.partitionBy("currency").json(
        location, ignoreNullFields=False
    )


def read_currency_files(spark: SparkSession, location: str) -> DataFrame:
    """Read rates written by ``write_currency_files``."""
    file_schema = StructType(
        [
            StructField(f.name, LongType()) if f.name in _TIMESTAMP_COLUMNS else f
            for f in RATES_SCHEMA
        ]
    )
    records = spark.read.json(
        location, file_schema, mode="FAILFAST", recursiveFileLookup=True
    )
    return records.withColumns(
        {name: F.timestamp_millis(name) for name in _TIMESTAMP_COLUMNS}
    )


def write_rates_csv(rates: DataFrame, location: str) -> None:
    """Write the rates as CSV files, each with a header."""
    rates.write.options(maxRecordsPerFile=_ROWS_PER_CSV_FILE, **_CSV_OPTIONS).csv(
        location
    )


def read_rates_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read rates written by ``write_rates_csv``."""
    # A null marker that never occurs in the data distinguishes quoted empty strings from missing values.
    return spark.read.options(multiLine="true", nullValue="\u0000", **_CSV_OPTIONS).csv(
        location, RATES_SCHEMA
    )
