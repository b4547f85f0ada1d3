"""Raw table compaction by removing consecutive duplicate snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lag, max_by, min_by, row_number, struct

from repo_pulse.functions.periods import utc_date
from repo_pulse.operators.frames import union_with_source
from repo_pulse.operators.snapshots import SNAPSHOT_ORDER, parse_snapshots

# Rows with the same payload and repository have the same hash.
CONTENT_HASH = "unhex(sha2(concat_ws(':', coalesce(string(repo_id), ''), data), 256))"
IS_COMPLETE = "repo_id IS NOT NULL AND data IS NOT NULL"


def deduplicate_snapshots(raw_df: DataFrame) -> DataFrame:
    """Keep the rows whose payload or repository differs from the previous row in snapshot order.

    No task sorts a record's full history. Within a load, duplicates are adjacent, so one is
    kept. Across loads, only the first row of a load can be a consecutive duplicate, matching
    the last row of the previous load.

    ``raw_df`` is scanned and hashed once. Both sides of the join reuse the same shuffle exchange,
    as long as they need the same columns and rows from it.
    """
    snapshot_keys = ["record_id", "loaded_at", "content"]
    dedup_window = Window.partitionBy(*snapshot_keys).orderBy("batch_id", "updated_at")
    deduplicated = (
        _with_content_hash(raw_df)
        .withColumn("copy", row_number().over(dedup_window))
        .filter("copy = 1")
    )
    changed = deduplicated.join(
        _find_unchanged_across_loads(deduplicated), snapshot_keys, "left_anti"
    )
    return changed.filter(f"({IS_COMPLETE}) OR content IS NULL").select(*raw_df.columns)


def _with_content_hash(raw_df: DataFrame) -> DataFrame:
    """Add ``updated_at`` and the ``content`` hash to raw rows.

    Incomplete rows get a null hash, so they count as duplicates within a record and load. Each is
    also emitted with its actual hash, only as a placeholder in the load's snapshot order.
    """
    parsed = parse_snapshots(raw_df.withColumnRenamed("batch_id", "batch"), {})
    content_hash = expr(
        f"explode(if({IS_COMPLETE}, array({CONTENT_HASH}), array(NULL, {CONTENT_HASH})))"
    )
    return parsed.withColumnRenamed("batch", "batch_id").withColumn(
        "content", content_hash
    )


def _find_unchanged_across_loads(snapshots: DataFrame) -> DataFrame:
    sort_key = struct(*SNAPSHOT_ORDER)
    load_window = Window.partitionBy("record_id").orderBy("loaded_at")
    return (
        snapshots.groupBy("record_id", "loaded_at")
        .agg(
            min_by("content", sort_key).alias("content"),
            max_by("content", sort_key).alias("last"),
        )
        .withColumn("before", lag(struct("record_id", "last")).over(load_window))
        .filter("content = before.last")
        # Use the lagged id. With the row's own id, the join's null filter would be pushed down to
        # the scan on this side only, preventing exchange reuse.
        .select("before.record_id", "loaded_at", "content")
    )


def compute_compaction_savings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute row counts before and after compaction, and payload bytes dropped, per load date."""
    return (
        union_with_source("side", {"before": before, "after": after})
        .groupBy(utc_date("loaded_at").alias("load_date"))
        .agg(
            expr("count_if(side = 'before') AS rows_before"),
            expr("count_if(side = 'after') AS rows_after"),
            expr(
                "sum(if(side = 'before', 1, -1) * octet_length(data)) AS bytes_dropped"
            ),
        )
    )
