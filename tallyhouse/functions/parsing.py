"""Strict parsers for numbers, timestamps, CSV fields and JSON documents in string columns.

Spark's built-in casts and parsers are lenient: they accept padding, partial dates and trailing text
after a JSON value. These expressions validate the format first and return null for invalid input.
They never raise, so one malformed field cannot fail a load.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from tallyhouse.functions.money import AMOUNT

_INTEGER = r"\A[+-]?\d+\z"
_NUMBER = r"\A[+-]?\d+(\.\d+)?([eE][+-]?0*\d{1,4})?\z"
_ZERO_AT_ANY_SCALE = r"\A[+-]?(0+(\.0+)?[eE][+-]?\d+|\d+(\.\d+)?[eE]-0*[1-9]\d{4,})\z"
_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?\z"

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
_MIN_EPOCH_MILLIS = -62_135_596_800_000
_MAX_EPOCH_MILLIS = 253_402_300_799_999

# Possessive quantifiers prevent a stack overflow in the regex engine on long fields.
_CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_JSON_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_JSON_NUMBER = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
_JSON_NUMBER_BEYOND_DOUBLE = r"[:,\[]\s*+-?(?:[\d.]{16}|[\d.]++[eE])"


def parse_decimal(text: Column) -> Column:
    """Parse a number with optional sign, fraction and exponent as ``AMOUNT``, rounding half away from zero."""
    return F.coalesce(
        F.when(text.rlike(_NUMBER), text.try_cast(AMOUNT)),
        F.when(text.rlike(_ZERO_AT_ANY_SCALE), F.lit(0)),
    )


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 32-bit integer."""
    return F.when(text.rlike(_INTEGER), text.try_cast(IntegerType()))


def parse_whole_number(text: Column) -> Column:
    """Parse a 64-bit integer in any numeric notation, such as ``1500``, ``1500.0`` or ``1.5e3``."""
    number = parse_decimal(text)
    return F.when(text.rlike(_INTEGER), text.try_cast(LongType())).when(
        number % 1 == 0, number.try_cast(LongType())
    )


def is_whole_number(text: Column) -> Column:
    """Check whether the text represents a whole number of any size."""
    return text.rlike(_INTEGER) | parse_whole_number(text).isNotNull()


def parse_time(text: Column) -> Column:
    """Parse an ISO timestamp, rejecting invalid calendar values. Assume UTC if there is no offset."""
    return F.when(text.rlike(_TIME), text.try_cast(TimestampType()))


def parse_epoch_millis(text: Column) -> Column:
    """Parse epoch milliseconds as a timestamp."""
    millis = parse_whole_number(text)
    return F.timestamp_millis(
        F.when(millis.between(_MIN_EPOCH_MILLIS, _MAX_EPOCH_MILLIS), millis)
    )


def parse_csv_value(text: Column, data_type: DataType) -> Column:
    """Parse a CSV field as its declared type."""
    parsers = {
        DecimalType: parse_decimal,
        IntegerType: parse_integer,
        TimestampType: parse_time,
    }
    return text if data_type == StringType() else parsers[type(data_type)](text)


def parse_json_value(text: Column, data_type: DataType) -> Column:
    """Parse a JSON scalar as its declared type. Timestamps are given in epoch milliseconds."""
    parsers = {
        DecimalType: parse_decimal,
        IntegerType: parse_whole_number,
        TimestampType: parse_epoch_millis,
    }
    return (
        text
        if data_type == StringType()
        else parsers[type(data_type)](text).try_cast(data_type)
    )


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, keeping their quotes. Return null if the quoting is malformed."""
    has_valid_quoting = line.rlike(rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z")
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD}),"))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, fields
    )


def unquote_csv_field(field: Column) -> Column:
    """Unquote a field from ``split_csv_line``. An empty field, quoted or not, becomes null."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_json_document(text: Column, schema: str) -> Column:
    """Generate one parsed row if the text is exactly one JSON document matching ``schema``, otherwise no rows.

    Declare scalars as strings to preserve numbers as written. Spark converts unquoted fractional
    numbers through a double, so numbers are quoted first in documents that could lose precision.
    Wrapping the text in an envelope makes any trailing content a syntax error.
    """
    envelope = F.concat(F.lit('{"body":['), text, F.lit('],"complete":true}'))
    quoted = F.regexp_replace(envelope, f"{_JSON_STRING}|{_JSON_NUMBER}", '"$1$2"')
    parsed = F.from_json(
        F.when(text.rlike(_JSON_NUMBER_BEYOND_DOUBLE), quoted).otherwise(envelope),
        f"body array<{schema}>, complete boolean, damage string",
        {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "damage"},
    )
    valid_envelopes = F.filter(
        F.array(parsed),
        lambda x: x.complete & x.damage.isNull() & (F.size(x.body) == 1),
    )
    return F.explode(F.array_compact(F.flatten(valid_envelopes.body)))
