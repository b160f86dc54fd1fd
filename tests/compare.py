"""Compare Spark and DuckDB results, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in ``data_dir`` registered as a view of the same name."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        return conn.sql(sql).to_arrow_table()


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, comparing floats within a small tolerance."""
    actual_table = actual.toArrow()
    assert _get_column_types(actual_table) == _get_column_types(expected)
    assert_same_rows(_rows(actual_table), _rows(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    """Return a key that sorts by exact values before floats, so rounding errors do not reorder rows."""
    exact_values = [str(value) for value in row if not isinstance(value, (float, list))]
    return exact_values, [
        value for value in row if isinstance(value, float) and not math.isnan(value)
    ]


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, (tuple, list)) and isinstance(b, (tuple, list)):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=2e-7, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
