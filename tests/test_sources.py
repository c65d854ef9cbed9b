"""Tests for strict parsing, file ingestion and round trips. All malformed lines and payloads are synthetic."""

import csv
import io
import json
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import parsing
from tallyhouse.sources import rate_files
from tallyhouse.sources.csv_exports import load_export, build_load_report
from tallyhouse.sources.inputs import LandingZone
from tallyhouse.storage.warehouse import QUARANTINE
from tests.support.compare import assert_same_rows, compute_expected_rows
from tests.support.odd_tables import CSV_FILES
from tests.support.tables import (
    at,
    make_candle,
    make_dataframe,
    write_landing_tables,
    settings,
    values,
)

MAX_DECIMAL = "9" * 28 + "." + "9" * 10


def parse_texts(spark, parse_fn, texts):
    """Map each input string to its parsed value, omitting inputs for which a generator expression yields no rows."""
    df = spark.createDataFrame(pa.table({"text": list(texts)}))
    return dict(df.select("text", parse_fn(F.col("text"))).collect())


def test_parse_decimal_rounds_half_away_from_zero_and_rejects_overflow(spark):
    valid = {
        "+1.5": "1.5",
        "007": "7",
        "2.5E-2": "0.025",
        "-0.00000000005": "-1e-10",
        "4.9e-11": "0",
        MAX_DECIMAL: MAX_DECIMAL,
    }
    valid |= {
        "1e27": "1e27",
        "1e-400": "0",
        "1e-99999999999": "0",
        "0e99999999999": "0",
    }
    valid["0." + "3" * 60] = "0.3333333333"
    invalid = [
        "",
        " 1",
        "1 ",
        "1,5",
        "1e",
        "--1",
        "NaN",
        "Infinity",
        "0x10",
        "1d",
        "١",
        "1e28",
        MAX_DECIMAL + "5",
        "1\n",
    ]
    expected = {
        text: Decimal(number) for text, number in valid.items()
    } | dict.fromkeys([*invalid, "1e99999999999"])
    assert parse_texts(spark, parsing.parse_decimal, expected) == expected


def test_parse_time_requires_complete_valid_timestamps(spark):
    valid = {
        "2024-02-29 23:59:59": at("2024-02-29 23:59:59"),
        "2025-01-01T00:00:00.5Z": at("2025-01-01 00:00:00.5"),
        "2025-01-01T00:00:00.000001+05:30": at("2024-12-31 18:30:00.000001"),
        "2025-01-01T00:00:00-08:00": at("2025-01-01 08:00"),
    }
    invalid = [
        "2023-02-29 00:00:00",
        "2025-13-01 00:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01 00:00:60",
        "2025-01-01",
    ]
    invalid += [
        "2025-1-1 00:00:00",
        "2025-01-01 00:00",
        "2025-01-01 00:00:00.1234567",
        "2025-01-01 00:00:00 UTC",
        "now",
    ]
    assert parse_texts(
        spark, parsing.parse_time, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_csv_fields_round_trip_through_csv_writer(spark):
    rng, expected = Random(1), {}
    for _ in range(300):
        fields = [
            "".join(rng.choices('ab ,"\\é', k=rng.choice([0, 1, 4, 3000])))
            for _ in range(3)
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        ).writerow(fields)
        expected[buffer.getvalue()] = [field or None for field in fields]
    expected |= dict.fromkeys(['"a,b', 'a"b,c', '"a"b,c', ' "a",b', '"""'])

    def parse_fields(line):
        return F.transform(parsing.split_csv_line(line), parsing.unquote_csv_field)

    assert parse_texts(spark, parse_fields, expected) == expected


def test_parse_json_document_preserves_precision_and_rejects_trailing_content(spark):
    valid = {
        f'[{MAX_DECIMAL}, "a,1e5]\\"", null]': [MAX_DECIMAL, 'a,1e5]"', None],
        " [ 1E-3 ,\n12 ] ": ["1E-3", "12"],
        "[]": [],
    }
    invalid = [
        "",
        "null",
        "[1",
        "[1]]",
        "[1] x",
        "[1],[2]",
        "[1][2]",
        "['a']",
        "[1,]",
        "{}",
        "[01]",
        "[1e5,01]",
    ]
    assert (
        parse_texts(
            spark,
            lambda text: parsing.parse_json_document(text, "array<string>"),
            [*valid, *invalid],
        )
        == valid
    )


@pytest.mark.parametrize("export", ["users", "transactions", "rates"])
def test_csv_file_load_matches_archive_across_input_splits(
    spark, tmp_path, warehouse, odd_folder, export
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, lines in CSV_FILES.items():
        (landing_dir / name).write_text("\r\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        loaded_df = load_export(
            LandingZone(spark, str(landing_dir)), export, warehouse
        ).read()
    assert_same_rows(loaded_df, compute_expected_rows(f"load_{export}_csv", odd_folder))

    rejected = values(
        warehouse.table(QUARANTINE, f"{export}_csv").read(), "file_name", "line"
    )
    data_lines = [
        (f"{export}_1.csv", line) for line in CSV_FILES[f"{export}_1.csv"][1:] if line
    ]
    assert set(rejected) <= set(data_lines)
    assert loaded_df.count() + len(rejected) == len(data_lines)


@pytest.mark.parametrize("split_bytes", ["9", "128MB"])
def test_load_report_counts_blank_lines_consistently_for_files_and_archive(
    spark, tmp_path, split_bytes
):
    files = {
        "users_1.csv": ["", "u1,1,,", " ", "\t", "", "u2,1,,"],
        "users_2.csv": ["u3,1,,", "u3,1,,"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    archive_dir = write_landing_tables(
        tmp_path / "archive",
        csv_lines=[
            (name, *numbered_line)
            for name in files
            for numbered_line in enumerate(files[name], 1)
        ],
    )
    split_settings = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
    }
    with settings(spark, split_settings):
        reports = [
            values(build_load_report(LandingZone(spark, landing_dir).csv_lines()))
            for landing_dir in (str(tmp_path), archive_dir)
        ]
    assert (
        reports
        == [
            [("users_1.csv", "users", 4, 2, 2, 0), ("users_2.csv", "users", 1, 1, 0, 0)]
        ]
        * 2
    )


def test_load_report_includes_header_only_file(spark, tmp_path):
    (tmp_path / "users_2.csv").write_text("user_id,kyc_level,created_at,updated_at\n")
    assert values(build_load_report(LandingZone(spark, str(tmp_path)).csv_lines())) == [
        ("users_2.csv", "users", 0, 0, 0, 0)
    ]


def test_json_lines_and_csv_round_trip_is_lossless(spark, tmp_path):
    currencies = [
        "AAA",
        "aaa",
        " a/b=c ",
        'q"u,o\\te',
        "two\nlines",
        "cr\rlf\r\n",
        "",
        "null",
        "#1",
    ]
    rows = [
        make_candle(currency, "2025-01-01 00:00:00.999", price)
        for currency in currencies
        for price in (MAX_DECIMAL, "-1e-10", None)
    ]
    rates_df = make_dataframe(spark, "raw_rates", [*rows, (None,) * 15])
    rate_files.write_currency_files(rates_df, str(tmp_path / "json"))
    rate_files.write_rates_csv(
        rate_files.read_currency_files(spark, str(tmp_path / "json")),
        str(tmp_path / "csv"),
    )
    assert_same_rows(rate_files.read_rates_csv(spark, str(tmp_path / "csv")), rates_df)
