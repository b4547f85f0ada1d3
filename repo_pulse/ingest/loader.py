"""Incremental loader that appends fetched items newer than the high-water mark."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from repo_pulse.entities import ENTITIES, ENTITY_NAMES, Entity
from repo_pulse.functions.periods import utc_date, within
from repo_pulse.ingest.marks import mark, get_stored_totals
from repo_pulse.ingest.pages import classify_pages, extract_page_items
from repo_pulse.operators.frames import union_by_entity, explode_literals, union_all
from repo_pulse.session import run_concurrently
from repo_pulse.settings import utc
from repo_pulse.sources.raw_store import LoadRun, RawStore
from repo_pulse.sources.storage import materialize, resolve_work_folder
from repo_pulse.sources.tables import create_local_df

log = logging.getLogger(__name__)

IS_APPENDED = "is_new AND NOT is_stray"


@dataclass(frozen=True)
class LoadResult:
    """The result of one load run for one entity.

    Attributes:
        before: The output of ``get_stored_totals`` before the run.
        after: The output of ``get_stored_totals`` after the run.
        items: Every fetched item, flagged with ``is_stray`` and ``is_new``. New items were
            appended unless they belong to another entity (``is_stray``).
    """

    before: DataFrame
    after: DataFrame
    items: DataFrame


def load_pages(
    pages: DataFrame,
    store: RawStore,
    run: LoadRun,
    start_date: date,
    entities: Sequence[Entity] = ENTITIES,
) -> dict[Entity, LoadResult]:
    """Run an incremental load, appending new items one entity at a time.

    Each append is atomic, and high-water marks are derived only from stored rows. An interrupted
    run therefore keeps its completed appends, and the next run resumes each entity from there.
    """
    store.create(entities)

    def prepare_load(entity: Entity) -> tuple[DataFrame, DataFrame]:
        totals_before = get_stored_totals(store, entity)
        items = _classify_items(pages, entity, totals_before, start_date)
        return totals_before, materialize(
            items, resolve_work_folder(store.spark, "items")
        )

    def build_result(entity: Entity) -> LoadResult:
        totals_before, items = prepared_loads[entity]
        return LoadResult(
            totals_before,
            get_stored_totals(store, entity, appended=appended_counts[entity]),
            items,
        )

    prepared_loads = run_concurrently(store.spark, prepare_load, entities)
    appended_counts = {}
    for entity, (_, items) in prepared_loads.items():
        appended_counts[entity] = _append_new_items(items, entity, store, run)
    return run_concurrently(store.spark, build_result, entities)


def load_day_by_day(
    pages: DataFrame, store: RawStore, start_date: date
) -> list[LoadRun]:
    """Run one load per UTC fetch date, oldest first, stamped with the day's last ``fetched_at``."""
    pages = pages.filter(col("entity").isin(*ENTITY_NAMES))
    last_fetch_by_day = pages.groupBy(utc_date("fetched_at")).agg(
        expr("max(unix_micros(fetched_at))")
    )
    runs = [
        LoadRun(utc(1970) + timedelta(microseconds=micros))
        for _, micros in sorted(last_fetch_by_day.collect())
    ]
    for run in runs:
        day_start = utc(run.loaded_at.year, run.loaded_at.month, run.loaded_at.day)
        daily_pages = pages.filter(
            within("fetched_at", day_start, day_start + timedelta(days=1))
        )
        load_pages(daily_pages, store, run, start_date)
    return runs


def build_run_report(
    results: Mapping[Entity, LoadResult], pages: DataFrame, start_date: date
) -> DataFrame:
    """Report row counts and high-water marks before and after a run, per entity and repository.

    Includes every repository with stored rows or fetched pages.
    """

    def build_report_inputs(entity: Entity) -> DataFrame:
        totals_before = results[entity].before.toDF(
            "repo_id", "rows_before", "date_before"
        )
        requested_repos = pages.filter(col("entity") == entity.name).select("repo_id")
        items = results[entity].items.select(
            "repo_id", expr(IS_APPENDED).alias("is_appended")
        )
        return union_all(
            [totals_before, items, results[entity].after, requested_repos]
        ).fillna(0)

    return (
        union_by_entity({entity: build_report_inputs(entity) for entity in results})
        .groupBy("entity", "repo_id")
        .agg(
            mark("max(date_before)", start_date).alias("mark_before"),
            F.sum("rows_before").alias("rows_before"),
            count("is_appended").alias("items_fetched"),
            count_if("is_appended").alias("rows_appended"),
            F.sum("stored_rows").alias("rows_after"),
            mark("max(newest_date)", start_date).alias("mark_after"),
        )
    )


def compute_growth_by_run(raw_df: DataFrame, runs: Sequence[LoadRun]) -> DataFrame:
    """Compute cumulative totals per raw table after each of the latest ``runs``, numbered from 1.

    ``raw_df`` is the union of all raw tables, tagged by ``entity``, and is scanned once for all
    runs. Returns ``run_no``, ``run_date``, ``entity``, ``rows_appended``, ``total_rows``,
    ``distinct_records`` and ``newest_date``, which is null unless the rows have an ``item_date``.
    """
    if "item_date" not in raw_df.columns:
        raw_df = raw_df.withColumn("item_date", expr("string(NULL)"))
    run_rows = [
        (run.batch_id, n, run.loaded_at.date()) for n, run in enumerate(runs, start=1)
    ]
    schema = "batch_id string, run_no int, run_date date"
    runs_df = create_local_df(raw_df.sparkSession, run_rows, schema)
    records = (
        raw_df.join(runs_df.drop("run_date"), "batch_id", "left")
        .groupBy("entity", "record_id", expr("coalesce(run_no, 0) AS run_no"))
        .agg(count("*").alias("copies"), F.max("item_date").alias("item_date"))
        .withColumn(
            "first_run", F.min("run_no").over(Window.partitionBy("entity", "record_id"))
        )
    )
    run_spine = runs_df.select(
        "run_no", "run_date", explode_literals(ENTITY_NAMES).alias("entity")
    )
    cumulative_window = Window.partitionBy("entity").orderBy("run_no")
    return (
        union_all([records, run_spine])
        .groupBy("run_no", "entity")
        .agg(
            F.max("run_date").alias("run_date"),
            expr("coalesce(sum(copies), 0) AS rows_appended"),
            expr("count_if(run_no = first_run) AS new_records"),
            F.max("item_date").alias("item_date"),
        )
        .select(
            "run_no",
            "run_date",
            "entity",
            "rows_appended",
            F.sum("rows_appended").over(cumulative_window).alias("total_rows"),
            F.sum("new_records").over(cumulative_window).alias("distinct_records"),
            F.max("item_date").over(cumulative_window).alias("newest_date"),
        )
        .filter("run_no > 0")
    )


def _classify_items(
    pages: DataFrame, entity: Entity, stored_totals: DataFrame, start_date: date
) -> DataFrame:
    is_newer = col("item_date") > mark("newest_date", start_date)
    return (
        extract_page_items(classify_pages(pages), entity)
        .join(stored_totals, "repo_id", "left")
        .withColumn("is_new", coalesce(is_newer, lit(entity.keeps_undated)))
        .withColumn("data", expr(f"if({IS_APPENDED}, data, NULL)"))
        .select("repo_id", "record_id", "data", "is_new", "is_stray")
    )


def _append_new_items(
    items: DataFrame, entity: Entity, store: RawStore, run: LoadRun
) -> dict[str, int]:
    """Append the new items and return the appended row count, keyed by load date."""
    counts = items.filter("is_new").selectExpr(
        "count_if(NOT is_stray)", "count_if(is_stray)"
    )
    appended_count, other_entity_count = counts.first()
    if appended_count:
        store.append(entity, items.filter(IS_APPENDED), run)
    log.info(
        "%s: appended %d rows, dropped %d of another kind",
        entity.table,
        appended_count,
        other_entity_count,
    )
    return {run.loaded_at.date().isoformat(): appended_count} if appended_count else {}
