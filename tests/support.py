"""Helpers for comparing query results with each other and with DuckDB reference results."""

from __future__ import annotations

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from repo_pulse.expected_sql import build_expected_sql

TABLES = (
    "raw_commits",
    "raw_pull_requests",
    "raw_issues",
    "raw_pull_request_details",
    "api_pages",
    "api_detail_responses",
    "repositories",
)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "**" / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
    return connection


def run_reference_sql(name: str, data_dir: str | Path) -> pa.Table:
    """Run the named query from the ``sql`` directories in DuckDB and return its result."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(build_expected_sql(name)).to_arrow_table()


def tuples(rows: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as a sorted list of tuples, with timestamps as naive UTC datetimes."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    arrays = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in (table.select(columns) if columns else table).columns
    ]
    return sorted(zip(*(column.to_pylist() for column in arrays)), key=_sort_key)


def diff_results(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> list[str]:
    """List schema or row differences between two results, ignoring row order and float rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    if _describe_columns(actual) != _describe_columns(expected):
        return [
            f"columns {_describe_columns(actual)} instead of {_describe_columns(expected)}"
        ]
    actual_rows = tuples(actual)
    expected_rows = tuples(expected)
    diffs = (
        [f"{len(actual_rows)} rows instead of {len(expected_rows)}"]
        if len(actual_rows) != len(expected_rows)
        else []
    )
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if not all(map(_is_close, a, b))
    ]
    return diffs + [f"{a} instead of {b}" for a, b in mismatches[:3]]


def get_physical_plan(rows: DataFrame) -> str:
    """Return the formatted physical plan. After ``collect``, this is the final executed plan."""
    with redirect_stdout(StringIO()) as stdout:
        rows.explain("formatted")
    return stdout.getvalue()


def get_file_mtimes(directory: str) -> dict[Path, int]:
    """Return the modification time of every file under ``directory``, recursively."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def _describe_columns(table: pa.Table) -> list[str]:
    return [
        f"{field.name} {str(field.type).partition('[')[0]}" for field in table.schema
    ]


def _sort_key(row: tuple) -> list[tuple]:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [
        (type(value).__name__, 0 if value is None else value) for value in floats_last
    ]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
