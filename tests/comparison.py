"""Helpers for comparing Spark results with DuckDB results and with each other, ignoring row order."""

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as a sorted list of tuples."""
    return _to_sorted_rows(df.toArrow(), range(len(df.columns)))


def get_input_folders(df: DataFrame) -> set[str]:
    """Return the directories containing a DataFrame's input files."""
    return {path.rpartition("/")[0] for path in df.inputFiles()}


def _to_sorted_rows(table: pa.Table, sort_indices: Sequence[int]) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, within floating-point tolerance."""

    def get_column_types(table: pa.Table) -> list[tuple]:
        return [
            (field.name, getattr(field.type, "value_type", field.type))
            for field in table.schema
        ]

    assert get_column_types(actual) == get_column_types(expected)
    sort_indices = sorted(
        range(actual.num_columns),
        key=lambda i: pa.types.is_floating(actual.schema[i].type),
    )
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual, sort_indices), _to_sorted_rows(expected, sort_indices)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert actual.num_rows == expected.num_rows


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a job's output matches the result of the reference SQL on the same tables."""
    assert_tables_equal(df.toArrow(), run_sql(sql, data_dir))
