"""Order-insensitive DataFrame assertions with floating-point tolerance."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, source: str) -> pa.Table:
    """Run DuckDB SQL with every Parquet table in a folder registered under its name."""
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: DataFrame, sql: str, source: str) -> int:
    """Check a result's column names, types and rows against SQL, and return the number of rows."""
    actual = result.toArrow()
    expected = run_sql(sql, source)
    assert _column_types(actual) == _column_types(expected), (
        _column_types(actual),
        _column_types(expected),
    )
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))
    return len(expected)


def assert_readable_without_spark(folder: str | Path, expected: DataFrame) -> None:
    """Check that a recursive Parquet scan of a folder in DuckDB returns exactly the expected rows."""
    columns = ", ".join(f'"{name}"' for name in expected.columns)
    scan_sql = f"read_parquet('{folder}/**/*.parquet', hive_partitioning = true)"
    assert_same_rows(
        duckdb.sql(f"SELECT {columns} FROM {scan_sql}").fetchall(), expected
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Check that rows match in any order, including duplicates. Expected NaNs are treated as null."""
    actual, expected = (
        _to_tuples(rows.toArrow()) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    actual = sorted(actual, key=_sort_key)
    expected = sorted(map(_nan_as_null, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def _column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _nan_as_null(value: object) -> object:
    if isinstance(value, list | tuple):
        return [_nan_as_null(element) for element in value]
    return None if isinstance(value, float) and math.isnan(value) else value


def _sort_key(row: Sequence) -> tuple:
    """Sort by exact values first, so floating-point error cannot reorder rows that have a key."""
    exact = [str(value) for value in row if not isinstance(value, float | list | None)]
    rounded = [
        f"{value + 0.0:.8e}" if isinstance(value, float) else "" for value in row
    ]
    return exact, rounded


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance * 1e-3
        )
    return actual == expected
