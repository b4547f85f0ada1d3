"""Trace anomalous rows in published fact tables to their source payloads and ingestion runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from repo_pulse.functions.payload import time, with_fields
from repo_pulse.operators.snapshots import SNAPSHOT_ORDER


def _anomalous_rows_sql(entity: str, end_column: str, state_mismatch_sql: str) -> str:
    return f"""
        SELECT '{entity}' AS entity, problem, raw.*
        FROM raw_{entity} AS raw
        JOIN (
            SELECT record_id,
                   CASE WHEN created_at IS NULL THEN 'no_start'
                        WHEN {end_column} < created_at THEN 'ends_before_start'
                        WHEN greatest(created_at, {end_column}) > :now THEN 'future'
                        WHEN {state_mismatch_sql} THEN 'state_mismatch' END AS problem
            FROM fact_{entity}
        ) AS fact ON fact.record_id = raw.record_id
        WHERE problem IS NOT NULL
    """


# Run with ``Warehouse.sql``. A pull request closed without being merged is not an anomaly.
ANOMALOUS_ROWS_SQL = "UNION ALL".join(
    [
        _anomalous_rows_sql(
            "pull_requests", "merged_at", "is_merged AND NOT state <=> 'closed'"
        ),
        _anomalous_rows_sql("issues", "closed_at", "is_closed != (state <=> 'closed')"),
    ]
)


def number_snapshots(df: DataFrame) -> DataFrame:
    """Number the raw rows per ``entity`` and record in snapshot order, and flag the latest.

    ``df`` must also include the record's ``problem``. Exact duplicates are collapsed to a count
    before the sort and exploded afterwards, so they do not skew the window partitions.
    """
    deduplicated_df = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    record_window = Window.partitionBy("entity", "record_id")
    cumulative_window = record_window.orderBy(*SNAPSHOT_ORDER, "batch_id")
    return (
        with_fields(deduplicated_df, {"updated_at": time("updated_at")})
        .withColumns(
            {
                "last": F.sum("copies").over(cumulative_window),
                "total": F.sum("copies").over(record_window),
            }
        )
        .selectExpr("*", "explode(sequence(last - copies + 1, last)) AS snapshot_no")
        .selectExpr(
            *"entity record_id snapshot_no problem".split(),
            "snapshot_no = total AS is_current",
            *"repo_id loaded_at batch_id data".split(),
        )
    )
