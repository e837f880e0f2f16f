"""Helpers for comparing a job's output with its reference SQL query."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail import sql


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def query(data_dir: str, sql_text: str) -> list[tuple]:
    """Run a query and return its rows. The query may reference the library's SQL files as tables."""
    with connect(data_dir) as connection:
        return connection.sql(sql.prepend_ctes(sql_text)).fetchall()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as sorted tuples, with timestamps converted to naive UTC."""
    table = _strip_time_zones(
        result.toArrow() if isinstance(result, DataFrame) else result
    )
    return sort_rows(list(zip(*(column.to_pylist() for column in table.columns))))


def sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort rows with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(
    result_df: DataFrame, data_dir: str, reference_sql: str, allow_empty: bool = False
) -> None:
    """Assert that the result matches the reference query's columns, types and rows, ignoring the run's ``task_id``."""
    actual = _strip_time_zones(result_df.drop("task_id").toArrow())
    with connect(data_dir) as connection:
        expected = _strip_time_zones(connection.sql(reference_sql).to_arrow_table())
    assert allow_empty or len(expected) > 0, "the data does not exercise the job"
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_rows_equal(collect_sorted_rows(actual), collect_sorted_rows(expected))


def _strip_time_zones(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.schema.names, types)))


def _column_types(table: pa.Table) -> list[tuple]:
    types = [
        [dtype.value_type] if pa.types.is_list(dtype) else dtype
        for dtype in table.schema.types
    ]
    return list(zip(table.schema.names, types))


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
