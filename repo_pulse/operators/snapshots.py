"""Parse and deduplicate record snapshots.

*Snapshot order* sorts the raw rows of one record by ``loaded_at``, then by the payload's
``updated_at`` (nulls first), then by ``data``, ``repo_id`` and ``batch_id``. The last row is the
*current* snapshot. This is a total order, so results are deterministic regardless of input row
order or task retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number

from repo_pulse.functions.payload import Field, time, with_fields

# Rows that tie on all of these columns differ only in ``batch_id``, which no model includes.
SNAPSHOT_ORDER = ("loaded_at", "updated_at", "data", "repo_id")


def parse_snapshots(raw_df: DataFrame, fields: Mapping[str, Field]) -> DataFrame:
    """Parse each raw row's payload, adding ``is_damaged``, ``updated_at`` and the given fields."""
    return with_fields(
        raw_df.drop("batch_id"), {"updated_at": time("updated_at"), **fields}
    )


def get_latest_snapshots(
    snapshots_df: DataFrame,
    keys: Sequence[str] = ("record_id",),
    columns: Sequence[str] = (),
) -> DataFrame:
    """Return the latest parsed snapshot for each key.

    Selects the keys and ``columns``, which defaults to every column except the payload. Each task
    keeps only its latest row per key before the shuffle, so a heavily duplicated record shuffles
    one row per task.
    """
    columns = [
        name for name in columns or snapshots_df.columns if name not in (*keys, "data")
    ]
    latest_first = Window.partitionBy(*keys).orderBy(*map(desc, SNAPSHOT_ORDER))
    ranked_df = snapshots_df.withColumn("_rank", row_number().over(latest_first))
    return ranked_df.filter("_rank = 1").selectExpr(*keys, *columns)
