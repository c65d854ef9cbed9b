"""Load CSV exports into typed raw tables, accounting for every line.

Spark's CSV reader repairs malformed quoting, accepts padded numbers and partial timestamps, and does
not report why it rejects a line. Financial data needs strict parsing, so lines are validated here
and accepted only if their structure and all of their values are valid.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import (
    parse_csv_value,
    split_csv_line,
    unquote_csv_field,
)
from tallyhouse.privacy.pseudonyms import PseudonymRegistry
from tallyhouse.sources.inputs import LandingZone
from tallyhouse.sources.schemas import CSV_EXPORT_SCHEMAS
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.table import Progress, Table
from tallyhouse.storage.warehouse import QUARANTINE, RAW, Warehouse

ACCEPTED = "accepted"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"


def validate_lines(lines: DataFrame, export: str) -> DataFrame:
    """Parse the lines of an export's files into typed columns and add a ``verdict``.

    The verdict is ``bad_shape`` for malformed quoting or a wrong field count, ``bad_value`` for an
    unparseable timestamp or number, null for a null or empty line, and ``accepted`` otherwise.
    """
    schema = CSV_EXPORT_SCHEMAS[export]
    columns = schema.fieldNames()
    export_lines = lines.where(
        F.col("file_name").rlike(rf"(?s)\A{export}(_.*)?\.csv\z")
    )

    # Wrap each step in a generator, or a pushed-down filter would re-evaluate it for every column.
    split = export_lines.select(
        "file_name",
        "line",
        F.explode(F.array(split_csv_line(F.col("line")))).alias("fields"),
    )
    raw_values = F.struct(
        *(
            unquote_csv_field(F.get("fields", i)).alias(name)
            for i, name in enumerate(columns)
        )
    )
    unquoted = split.select(
        "file_name", "line", "fields", F.explode(F.array(raw_values)).alias("text")
    )
    values = F.struct(
        *(
            parse_csv_value(F.col(f"text.{field.name}"), field.dataType).alias(
                field.name
            )
            for field in schema
        )
    )
    typed = unquoted.select("*", F.inline(F.array(values)))

    has_parse_error = " OR ".join(
        f"(text.`{name}` IS NOT NULL AND `{name}` IS NULL)" for name in columns
    )
    verdict = (
        F.when(F.col("line").isNull() | (F.col("line") == ""), None)
        .when(~F.array_size("fields").eqNullSafe(len(columns)), BAD_SHAPE)
        .when(F.expr(has_parse_error), BAD_VALUE)
        .otherwise(ACCEPTED)
    )
    return typed.select("file_name", "line", verdict.alias("verdict"), *columns)


def read_accepted_rows(inputs: LandingZone, export: str) -> DataFrame:
    """Read an export's accepted lines as typed rows, directly from its files."""
    return _filter_accepted(validate_lines(inputs.csv_lines(export), export))


def load_export(
    inputs: LandingZone,
    export: str,
    warehouse: Warehouse,
    progress: Progress | None = None,
) -> Table:
    """Overwrite the export's raw table with accepted lines and its quarantine table with rejected lines."""
    table = warehouse.table(RAW, export)
    is_rejected = F.col("verdict") != ACCEPTED
    pseudonyms = PseudonymRegistry(warehouse)
    validated = validate_lines(inputs.csv_lines(export), export).withColumn(
        "line", F.when(is_rejected, F.col("line"))
    )
    validated = materialize(validated, "judged-lines")
    rejected = validated.where(is_rejected).selectExpr(
        "file_name", "line", "verdict AS reason"
    )
    warehouse.table(QUARANTINE, f"{export}_csv").replace(pseudonyms.mask(rejected))
    table.replace(pseudonyms.mask(_filter_accepted(validated)), progress)
    return table


def build_load_report(lines: DataFrame) -> DataFrame:
    """Return each CSV file's target table and data line counts by verdict."""
    verdicts = [
        validate_lines(lines, export).select(
            "file_name", F.lit(export).alias("target_table"), "verdict"
        )
        for export in CSV_EXPORT_SCHEMAS
    ]
    counts = [
        F.count_if(F.col("verdict") == verdict).alias(verdict)
        for verdict in (ACCEPTED, BAD_SHAPE, BAD_VALUE)
    ]
    by_file = reduce(DataFrame.unionByName, verdicts).groupBy(
        "file_name", "target_table"
    )
    return by_file.agg(F.count("verdict").alias("data_lines"), *counts)


def _filter_accepted(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("verdict") == ACCEPTED).drop(
        "file_name", "line", "verdict"
    )
