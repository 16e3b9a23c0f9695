"""Helpers for comparing Spark results with each other and with DuckDB, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from haulhouse.jobs import load_reference_sql


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    return connect(data_dir).sql(sql).to_arrow_table()


def to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a result to an Arrow table with timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as row tuples, sorted with nulls first."""
    table = to_arrow_table(result)
    rows = zip(*[table[name].to_pylist() for name in columns or table.column_names])
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, with a small tolerance for doubles."""
    actual = to_arrow_table(actual)
    expected = to_arrow_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert actual.num_rows == expected.num_rows


def assert_matches_sql_definition(
    result: DataFrame | pa.Table, name: str, data_dir: str
) -> None:
    """Assert that a result matches the named reference SQL query run against `data_dir`."""
    assert_results_equal(result, query(data_dir, load_reference_sql(name)))


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-11)
    return one == other
