"""Build a warehouse's data dictionary, with column descriptions and completeness metrics."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from repo_pulse.models.catalog import Relation, raw_sources
from repo_pulse.operators.frames import union_with_source, union_all
from repo_pulse.plans.warehouse import Warehouse
from repo_pulse.sources.tables import create_local_df

ENTRY_SCHEMA = (
    "relation_name string, column_name string, layer string, data_type string,"
    " table_description string, column_description string, tested_not_null boolean,"
    " tested_unique boolean, raw_sources string"
)


def build_data_dictionary(
    warehouse: Warehouse, relations: Sequence[Relation]
) -> DataFrame:
    """Return one row per column of each relation, including empty tables.

    Types and descriptions are read from the catalog. Tests and lineage come from the same
    definitions that builds use. ``row_count`` and ``null_count`` are computed from the tables.
    """
    entries = [
        entry for relation in relations for entry in _entries(warehouse, relation)
    ]
    profiles = {
        rel.name: _profile_completeness(warehouse.table(rel.name), rel.columns)
        for rel in relations
    }
    return create_local_df(warehouse.spark, entries, ENTRY_SCHEMA).join(
        union_with_source("relation_name", profiles), ["relation_name", "column_name"]
    )


def _entries(warehouse: Warehouse, relation: Relation) -> Iterator[tuple]:
    description = warehouse.spark.catalog.getTable(
        warehouse.full_name(relation.name)
    ).description
    schema = warehouse.table(relation.name).schema
    for column in relation.columns:
        test_names = {test.name for test in relation.tests if test.column == column}
        yield (
            relation.name,
            column,
            relation.layer,
            schema[column].dataType.simpleString(),
            description,
            schema[column].metadata["comment"],
            "not_null" in test_names,
            "unique" in test_names,
            ",".join(raw_sources(relation.name)),
        )


def _profile_completeness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count and null count for each column.

    Only rows containing a null are read, so Parquet statistics let Spark skip raw table payloads.
    """
    nulls_df = df.filter(" OR ".join(f"{name} IS NULL" for name in columns))
    nulls_df = nulls_df.selectExpr(*(f"{name} IS NULL AS {name}" for name in columns))
    null_counts_sql = ", ".join(f"'{name}', count_if({name})" for name in columns)
    return (
        union_all([nulls_df, df.selectExpr("true AS _counted")])
        .selectExpr("count(_counted) AS row_count", f"map({null_counts_sql}) AS nulls")
        .selectExpr("row_count", "explode(nulls) AS (column_name, null_count)")
    )
