"""Order-insensitive row comparison. Values must match exactly, apart from a small floating-point tolerance."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.crosscheck import get_crosscheck_sql


def compute_expected_rows(query_name: str, data_dir: Path | str) -> pa.Table:
    """Run the named cross-check query in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(table_path / "*.parquet" if table_path.is_dir() else table_path)
            ).create_view(table_path.stem)
        return conn.sql(get_crosscheck_sql(query_name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same column names, types and rows, ignoring row order."""
    actual, expected = _normalize_and_sort(actual), _normalize_and_sort(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    mismatched_columns = [
        name for name in actual.column_names if not actual[name].equals(expected[name])
    ]
    for name in mismatched_columns:
        for i, (actual_value, expected_value) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _values_match(
                actual_value, expected_value
            ), f"{actual.take([i]).to_pylist()} != {expected.take([i]).to_pylist()}"


def _normalize_and_sort(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    column_types = {
        field.name: (
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        )
        for field in table.schema
    }
    sort_columns = sorted(
        column_types, key=lambda name: pa.types.is_floating(column_types[name])
    )
    return table.cast(pa.schema(column_types)).sort_by(
        [(name, "ascending") for name in sort_columns]
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
