"""High-water marks: the latest stored date for each repository and entity.

Dates are compared as the raw strings returned by the host, even if they cannot be parsed, and the
fetcher sends the same strings back. If no rows are stored, the watermark is the start date.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from repo_pulse.entities import ENTITIES, ENTITY_NAMES, Entity
from repo_pulse.functions.payload import text, with_fields
from repo_pulse.operators.frames import union_by_entity, fill_missing_rows, union_all
from repo_pulse.settings import Settings
from repo_pulse.sources.raw_store import ALL_LOADS, RawStore
from repo_pulse.sources.versioned import VersionedTable


def extract_item_dates(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Extract ``item_date`` from each raw row's payload and drop the payload."""
    return with_fields(raw_df, {"item_date": text(entity.date_path)}).drop(
        "data", "is_damaged"
    )


def extract_all_item_dates(raw_tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Apply ``extract_item_dates`` to each raw table and union them with an ``entity`` column."""
    return union_by_entity(
        {entity: extract_item_dates(df, entity) for entity, df in raw_tables.items()}
    )


def get_stored_totals(
    store: RawStore,
    entity: Entity,
    keep: bool = True,
    appended: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return ``stored_rows`` and ``newest_date`` per ``repo_id`` for a raw table.

    Extracting the dates means parsing every payload, which would cost far more than the load. The
    totals are therefore cached next to the table, with the row counts per load day that they cover,
    and only days with new rows are parsed. With ``keep=False``, the cache is read but not updated.

    The table's writer can pass ``appended``, the row counts per load day added since its last call.
    If all those days are new, the totals are updated incrementally without recounting the table.
    """
    cache_table = VersionedTable(store.root / "marks" / entity.name)
    cached_counts = cache_table.notes()
    cache_exists = cache_table.exists()
    only_new_days = (
        appended is not None
        and bool(cached_counts)
        and cached_counts.keys().isdisjoint(appended)
    )
    if only_new_days:
        daily_counts = {**cached_counts, **appended}
    else:
        daily_counts = store.rows_by_day(entity) if keep or cache_exists else {}
    if cache_exists and daily_counts == cached_counts:
        return cache_table.read()
    # The table's files are listed after counting, so the totals cover at least the counted rows.
    raw_df = store.read(entity)
    if cache_exists and all(
        daily_counts.get(day, 0) >= count for day, count in cached_counts.items()
    ):
        changed_totals = _to_totals(
            store.read(entity, ALL_LOADS.changed(cached_counts, daily_counts)), entity
        )
        partial_totals = cache_table.read().union(changed_totals)
        if not only_new_days:
            dates = partial_totals.drop("stored_rows")
            partial_totals = union_all(
                [raw_df.selectExpr("repo_id", "1L AS stored_rows"), dates]
            )
    else:
        partial_totals = _to_totals(raw_df, entity)
    totals = partial_totals.groupBy("repo_id").agg(
        F.sum("stored_rows").alias("stored_rows"),
        F.max("newest_date").alias("newest_date"),
    )
    if not keep:
        return totals
    cache_table.replace(totals, notes=daily_counts)
    return cache_table.read()


def mark(latest_date_sql: str, start_date: date) -> Column:
    """Return the watermark: the latest date, or ``start_date`` if that is null or empty."""
    return expr(f"coalesce(nullif({latest_date_sql}, ''), '{start_date.isoformat()}')")


def get_watermarks(
    store: RawStore, repositories: DataFrame, settings: Settings
) -> DataFrame:
    """Return each entity's watermark for every repository that is listed or has stored rows.

    ``is_ahead`` flags a watermark that clock skew has moved into the future. No dated items are
    loaded for that repository until the current time passes it.
    """
    totals = union_by_entity(
        {entity: get_stored_totals(store, entity, keep=False) for entity in ENTITIES}
    )
    latest_dates = totals.selectExpr("repo_id", "entity", "newest_date AS newest")
    known_repos = union_all([latest_dates, repositories.select("repo_id")])
    watermark = mark("newest", settings.start_date)
    return fill_missing_rows(known_repos, ["repo_id"], "entity", ENTITY_NAMES).select(
        "entity",
        "repo_id",
        watermark.alias("mark"),
        expr("nullif(newest, '') IS NULL AS is_default"),
        (watermark > f"{settings.now:%Y-%m-%dT%H:%M:%SZ}").alias("is_ahead"),
    )


def _to_totals(raw_df: DataFrame, entity: Entity) -> DataFrame:
    return extract_item_dates(raw_df, entity).selectExpr(
        "repo_id", "1L AS stored_rows", "item_date AS newest_date"
    )
