"""Order-insensitive assertions for comparing Spark results with DuckDB results or expected rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB, with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    assert_tables_equal(result.toArrow(), run_sql(sql, data_dir))


def assert_frames_equal(result: DataFrame, expected: DataFrame) -> None:
    assert_tables_equal(result.toArrow(), expected.toArrow())


def assert_tables_equal(result: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows."""
    assert result.column_names == expected.column_names
    assert result.schema.types == expected.schema.types
    assert_rows_equal(_rows(result), _rows(expected))


def assert_rows_equal(result: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match, including duplicates, allowing for floating-point summation error."""
    result = sorted(result, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(result, expected):
        assert len(got) == len(wanted) and all(
            map(_cells_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(result) == len(
        expected
    ), f"{len(result)} rows instead of {len(expected)}"


def _rows(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def _sort_key(row: Sequence) -> tuple:
    non_float_key = tuple("" if isinstance(cell, float) else repr(cell) for cell in row)
    return non_float_key, tuple(cell for cell in row if isinstance(cell, float))


def _cells_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return got == wanted
