"""Incrementally update staging tables and monthly facts without reprocessing old loads."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnull, row_number, when

from repo_pulse.entities import Entity
from repo_pulse.functions.periods import month_index
from repo_pulse.models import staging
from repo_pulse.models.catalog import STAGING_MODELS, Model
from repo_pulse.operators.frames import cached, union_with_source
from repo_pulse.plans.warehouse import Warehouse
from repo_pulse.settings import add_months, as_utc, utc
from repo_pulse.sources.raw_store import ALL_LOADS, LoadWindow, RawStore
from repo_pulse.sources.storage import Location
from repo_pulse.sources.versioned import VersionedTable

INCREMENTS = "increments"


class IncrementalStage:
    """A staging table that merges increments of raw rows in any order.

    An increment contains complete loader runs, so ``loaded_at`` alone resolves conflicts between
    existing and incoming rows, and payloads need not be stored. In addition to the staging columns,
    the table has the ``loaded_at`` of each record's current snapshot and its ``first_loaded_at``.
    """

    def __init__(self, folder: Location, entity: Entity) -> None:
        self.entity = entity
        self.table = VersionedTable(
            folder / STAGING_MODELS[entity].name, key=["record_id"]
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed increment."""
        return self.table.read()

    def catch_up(
        self, raw_store: RawStore, windows: Iterable[LoadWindow] = (ALL_LOADS,)
    ) -> None:
        """Merge the new rows in each load window. Safe to rerun after an interruption.

        The table metadata checkpoints the merged row count per window and load day. A day with new
        rows, including late arrivals from an old run, is merged again in full. No other payloads
        are read.
        """
        for window in windows:
            checkpoint = self.table.notes()
            daily_counts = raw_store.rows_by_day(self.entity, window)
            if daily_counts != checkpoint.get(window.label):
                increment_df = raw_store.read(
                    self.entity,
                    window.changed(checkpoint.get(window.label, {}), daily_counts),
                )
                self._merge(increment_df, {**checkpoint, window.label: daily_counts})

    def _merge(self, increment_df: DataFrame, checkpoint: Mapping) -> None:
        first_loads_df = increment_df.groupBy("record_id").agg(
            F.min("loaded_at").alias("first_loaded_at")
        )
        incoming_df = (
            staging.stage(increment_df, self.entity)
            .selectExpr(*STAGING_MODELS[self.entity].columns, "loaded_at")
            .join(first_loads_df, "record_id", "left")
        )
        if self.table.exists():
            incoming_df = _merge_latest_records(
                self.read().join(first_loads_df, "record_id", "left_semi"), incoming_df
            )
        self.table.upsert(incoming_df, "merged", notes=checkpoint)


def with_incremental_staging(
    models: Iterable[Model], warehouse: Warehouse
) -> list[Model]:
    """Return the models with staging configured to parse and write only new data.

    A mart is rebuilt only if one of its input tables or a setting it uses has changed.
    Run a full build after changing model code.
    """

    def make_incremental_model(entity: Entity) -> Model:
        def sync_table(raw_store: RawStore) -> VersionedTable:
            stage = IncrementalStage(warehouse.root / INCREMENTS, entity)
            stage.catch_up(raw_store)
            return stage.table

        return replace(STAGING_MODELS[entity], upkeep=sync_table)

    entities = {model: entity for entity, model in STAGING_MODELS.items()}
    return [
        make_incremental_model(entities[m]) if m in entities else replace(m, lazy=True)
        for m in models
    ]


def with_staging_since(
    models: Iterable[Model], warehouse: Warehouse, raw_store: RawStore, since: datetime
) -> list[Model]:
    """Return the models with staging configured to parse only loads at or after ``since``.

    The published staging tables must cover all earlier loads. Those need no reparsing, because a
    record's latest load determines its state.
    """

    def make_refresh_model(entity: Entity) -> Model:
        def merge_new_loads(*_: object) -> DataFrame:
            staged_df = warehouse.table(STAGING_MODELS[entity].name)
            return staging.refresh_staged(
                staged_df, raw_store.read(entity, LoadWindow(since)), entity
            )

        return replace(STAGING_MODELS[entity], query=merge_new_loads)

    entities = {model: entity for entity, model in STAGING_MODELS.items()}
    return [make_refresh_model(entities[m]) if m in entities else m for m in models]


def _merge_latest_records(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the latest row for each record, with its earliest ``first_loaded_at``.

    If ``loaded_at`` ties because a run was reprocessed, the incoming row takes precedence.
    """
    record_window = Window.partitionBy("record_id")
    latest_first = record_window.orderBy(desc("loaded_at"), col("side") == "stored")
    return (
        union_with_source("side", {"stored": stored_df, "incoming": incoming_df})
        .withColumns(
            {
                "first_loaded_at": F.min("first_loaded_at").over(record_window),
                "place": row_number().over(latest_first),
            }
        )
        .filter("place = 1")
        .drop("side", "place")
    )


def get_monthly_load_windows(
    raw_store: RawStore, entity: Entity, since: datetime
) -> list[LoadWindow]:
    """Return one window per UTC month with loads at or after ``since``, oldest first.

    The last window is open-ended, because its month may receive more loads.
    """
    loads_df = raw_store.read(entity, LoadWindow(since=since))
    months = sorted(
        row[0] for row in loads_df.select(month_index("loaded_at")).distinct().collect()
    )
    starts = [max(add_months(utc(1970), month), as_utc(since)) for month in months]
    return [LoadWindow(start, end) for start, end in zip(starts, [*starts[1:], None])]


def classify_merge_actions(staged_df: DataFrame, since: datetime) -> DataFrame:
    """Label each row as ``kept``, ``inserted`` or ``replaced`` by loads at or after ``since``."""
    action = (
        when(col("loaded_at") < as_utc(since), "kept")
        .when(col("first_loaded_at") >= as_utc(since), "inserted")
        .otherwise("replaced")
    )
    return staged_df.withColumn("merge_action", action).drop(
        "loaded_at", "first_loaded_at"
    )


def restate(table: VersionedTable, refreshed_df: DataFrame) -> DataFrame:
    """Update a monthly issue fact table to match ``refreshed_df``, writing only changed months.

    Returns each month's counts before and after the update, with a status of ``added``,
    ``removed``, ``restated`` or ``same``.
    """
    existing_df = table.read()
    with cached(refreshed_df):
        removed_df = existing_df.select("month").join(
            refreshed_df, "month", "left_anti"
        )
        changes_df = refreshed_df.subtract(existing_df).unionByName(
            removed_df, allowMissingColumns=True
        )
        table.upsert(changes_df, "restated", delete_where="opened_count IS NULL")
    old_df = existing_df.selectExpr(
        "month", "opened_count AS old_opened", "closed_count AS old_closed"
    )
    new_df = table.read().selectExpr(
        "month", "opened_count AS new_opened", "closed_count AS new_closed"
    )
    status = (
        when(isnull("old_opened"), "added")
        .when(isnull("new_opened"), "removed")
        .when(expr("old_opened = new_opened AND old_closed = new_closed"), "same")
        .otherwise("restated")
    )
    return old_df.join(new_df, "month", "full").withColumn("status", status)
