"""Declarative not-null and uniqueness tests."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from repo_pulse.operators.frames import union_all

REPORT_COLUMNS = ("table_name", "column_name", "test_name", "failures", "passed")


@dataclass(frozen=True)
class DataTest:
    """A constraint on one column. Uniqueness is checked per group of the ``within`` columns."""

    name: str
    column: str
    within: tuple[str, ...] = ()


def not_null(*columns: str) -> tuple[DataTest, ...]:
    """Create a not-null test for each column. Each null value counts as one failure."""
    return tuple(DataTest("not_null", column) for column in columns)


def primary_key(column: str, within: Sequence[str] = ()) -> tuple[DataTest, ...]:
    """Create not-null and uniqueness tests. Each duplicated non-null key counts as one failure."""
    return (*not_null(column), DataTest("unique", column, tuple(within)))


def run_tests(table_name: str, df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """Return one result row per test, with ``REPORT_COLUMNS`` and the table's ``row_count``.

    Null counts are computed in the same pass as the first uniqueness test, so a table with one key
    is scanned once. Without a uniqueness test, only rows containing a null are selected, so Parquet
    statistics let the scan skip a valid table's payloads. In that case ``row_count`` is null.
    """
    test_groups = [[test] for test in tests if test.name == "unique"]
    if test_groups:
        test_groups[0] += [test for test in tests if test.name == "not_null"]
        results_df = union_all(
            _run_single_pass(df, test_group) for test_group in test_groups
        )
    else:
        null_rows_df = df.filter(
            " OR ".join(f"{test.column} IS NULL" for test in tests)
        )
        results_df = _run_single_pass(null_rows_df, tests).withColumn(
            "row_count", expr("bigint(NULL)")
        )
    return results_df.select(
        lit(table_name).alias("table_name"), "*", expr("failures = 0 AS passed")
    )


def _run_single_pass(df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    key_columns = [
        name
        for test in tests
        if test.name == "unique"
        for name in (*test.within, test.column)
    ]
    tested_columns = sorted({test.column for test in tests})
    null_counts = (
        expr(f"count_if({column} IS NULL) AS _null_{column}")
        for column in tested_columns
    )
    counts_df = df.groupBy(*key_columns).agg(count("*").alias("_copies"), *null_counts)
    results_sql = ", ".join(
        f"struct('{test.column}' AS column_name, '{test.name}' AS test_name,"
        f" {_failures_sql(test)} AS failures)"
        for test in tests
    )
    return counts_df.selectExpr(
        f"array({results_sql}) AS results", "coalesce(sum(_copies), 0) AS row_count"
    ).selectExpr("inline(results)", "row_count")


def _failures_sql(test: DataTest) -> str:
    if test.name == "unique":
        return f"count_if(_copies > 1 AND {test.column} IS NOT NULL)"
    return f"coalesce(sum(_null_{test.column}), 0)"
