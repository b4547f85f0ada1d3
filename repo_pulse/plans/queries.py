"""Entry points that build, refresh and report on the warehouse.

Each takes a Spark session and a data folder. Output is written under ``target``, or under a new
subfolder of the cluster's shared folder. The data folder is never modified.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from repo_pulse.entities import COMMITS, ISSUES, PULL_REQUESTS
from repo_pulse.models import kpis, staging
from repo_pulse.models.activity import Activity
from repo_pulse.models.catalog import (
    CORE_MODELS,
    CORE_TABLES,
    FACT_ISSUES_MONTHLY,
    MODELS,
    SOURCES,
    with_upstream,
)
from repo_pulse.models.intermediate import filter_reviewable
from repo_pulse.operators.frames import union_with_source
from repo_pulse.plans import incremental, layout, reports
from repo_pulse.plans.build import (
    BuildFailed,
    build,
    build_gated,
    open_or_build,
    refresh,
    release,
)
from repo_pulse.plans.dictionary import build_data_dictionary
from repo_pulse.plans.warehouse import Warehouse, find_referenced_relations
from repo_pulse.session import run_concurrently
from repo_pulse.settings import PINNED_SETTINGS, Settings, utc
from repo_pulse.sources.raw_store import LoadRun, LoadWindow, RawStore
from repo_pulse.sources.storage import materialize, resolve_work_folder
from repo_pulse.sources.tables import read_pages

log = logging.getLogger(__name__)

# Default cutoff: loads before this timestamp make up a table's initial version.
FIRST_INCREMENT = utc(2026, 1, 1)

DEFAULT_STATEMENT = """
    SELECT is_active, contributor.is_bot,
           count(DISTINCT author_id) AS contributors,
           count(*) AS pull_requests,
           count_if(is_merged) AS merged_prs,
           avg(cycle_time_hours) AS avg_cycle_time_hours
    FROM fact_pull_requests JOIN dim_contributors AS contributor USING (author_id)
    GROUP BY ALL
    ORDER BY pull_requests DESC
"""


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Build every staging, intermediate and mart model, and return the model inventory."""
    warehouse = Warehouse.at(spark, target)
    build(Activity(spark, data_dir), warehouse, settings)
    return reports.build_model_inventory(warehouse, CORE_MODELS)


def warehouse_build_gated(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    target: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build and test each model, and report which passed, failed or were skipped.

    A failed test is logged as an error, or raised as ``BuildFailed`` if ``strict``.
    """
    warehouse = Warehouse.at(spark, target)
    try:
        build_gated(Activity(spark, data_dir), warehouse, settings)
    except BuildFailed as exc:
        if strict:
            raise
        log.error("%s", exc)
    return warehouse.audit_table("run_results").read()


def warehouse_catalog(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    target: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Return the data dictionary for all raw, staging and mart columns.

    Each row has a column's type, description, tests, sources and null count. If ``warehouse`` is
    given, it is documented as is. Otherwise a warehouse is built first.
    """
    activity = Activity(spark, data_dir, warehouse=warehouse)
    return build_data_dictionary(
        open_or_build(activity, settings, target, CORE_MODELS), CORE_TABLES
    )


def daily_release(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    target: str | None = None,
    loaded_at: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load, check freshness, build and test, then report the outcome for each table.

    Tables downstream of stale data or a failed test keep their previous version. An empty warehouse
    is first bootstrapped from the existing raw rows. The load timestamp ``loaded_at`` defaults to
    the current time, or the pinned time under the default settings, but never to a reporting date.

    The report is written to the ``release`` audit table. A failure is logged as an error or, if
    ``strict``, raised as a ``BuildFailed`` with the report attached.
    """
    run = LoadRun(
        loaded_at
        or (PINNED_SETTINGS.now if settings is PINNED_SETTINGS else datetime.now(UTC))
    )
    warehouse = Warehouse.at(spark, target)
    activity = Activity(
        spark, data_dir, RawStore.at(spark, data_dir).clone(warehouse.root / "raw")
    )
    models = layout.with_partitioned_facts(CORE_MODELS)
    if not any(warehouse.stored(model.name).exists() for model in models):
        build(activity, warehouse, settings, models)
        models = incremental.with_staging_since(
            models, warehouse, activity.raw, run.loaded_at
        )
    counts_before_df = reports.row_counts(warehouse, CORE_TABLES, "rows_before")
    counts_before_df = materialize(
        counts_before_df, resolve_work_folder(spark, "row-counts")
    )

    def publish_report() -> DataFrame:
        counts_after_df = reports.row_counts(
            warehouse, list(SOURCES.values()), "rows_after"
        )
        audit_table = warehouse.audit_table("release")
        audit_table.replace(
            reports.build_release_report(warehouse, counts_before_df, counts_after_df)
        )
        return audit_table.read()

    try:
        release(read_pages(spark, data_dir), activity, warehouse, settings, run, models)
    except BuildFailed as exc:
        if strict:
            exc.report = publish_report()
            raise
        log.error("%s", exc)
    return publish_report()


def refresh_end_to_end(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Load the landed pages, rebuild and test all models, and return the three KPIs."""
    warehouse = Warehouse.at(spark, target)
    raw_store = RawStore.at(spark, data_dir).clone(warehouse.root / "raw")
    refresh(
        read_pages(spark, data_dir),
        Activity(spark, data_dir, raw_store),
        warehouse,
        settings,
    )
    return reports.build_kpi_table(warehouse.table).select(
        "kpi", "period", "volume", "kpi_value"
    )


def refresh_incremental(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Refresh like ``refresh_end_to_end``, but parse and merge only newly loaded payloads.

    For a new warehouse, the existing raw rows are staged first.
    """
    warehouse = Warehouse.at(spark, target)
    activity = Activity(
        spark, data_dir, RawStore.at(spark, data_dir).clone(warehouse.root / "raw")
    )
    models = incremental.with_incremental_staging(CORE_MODELS, warehouse)
    unstaged = [
        m
        for m in models
        if m.layer == "staging" and not warehouse.stored(m.name).exists()
    ]
    build(activity, warehouse, settings, unstaged)
    refresh(read_pages(spark, data_dir), activity, warehouse, settings, models)
    return reports.build_kpi_table(warehouse.table).select(
        "kpi", "period", "volume", "kpi_value"
    )


def analytical_summary(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    target: str | None = None,
    months: int = 6,
    quarters: int = 8,
) -> DataFrame:
    """Publish the KPI models and report their latest months and quarters."""
    warehouse = Warehouse.at(spark, target)
    models = with_upstream(reports.KPI_MODELS.values())
    build(Activity(spark, data_dir), warehouse, settings, models)
    return reports.summary(warehouse, months, quarters)


def kpis_from_start_date(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 2, 15),
    now: datetime = utc(2025, 11, 20),
) -> DataFrame:
    """Compute the three KPIs for the given period from all stored rows, regardless of load time.

    A mid-month start date excludes that month but keeps the rest of its quarter.
    """
    settings = Settings(now, start_date)
    activity = Activity(spark, data_dir)
    # Two KPIs read the merged pull requests, so materialize them once.
    merged_prs_df = filter_reviewable(
        activity.relation("fact_pull_requests", settings)
    ).filter("is_merged")
    merged_prs_df = materialize(merged_prs_df, resolve_work_folder(spark, "merges"))
    inputs = {
        "int_issues": activity.issues,
        "int_pull_requests": merged_prs_df,
        "fact_pull_requests": merged_prs_df,
    }
    kpi_df = reports.build_kpi_table(
        lambda name: MODELS[name].build(inputs.get, settings)
    )
    return kpi_df.drop("second_count")


def adhoc_sql_report(
    spark: SparkSession,
    data_dir: str,
    statement: str = DEFAULT_STATEMENT,
    parameters: Mapping[str, object] | None = None,
    settings: Settings = PINNED_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Publish the models that a SQL query references, then run the query.

    To query an existing warehouse, use ``Warehouse.sql``.
    """
    warehouse = Warehouse.at(spark, target)
    models = with_upstream(
        name for name in find_referenced_relations(statement) if name in MODELS
    )
    build(Activity(spark, data_dir), warehouse, settings, models)
    return warehouse.sql(statement, parameters)


def facts_partitioned_publish(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Publish the two large fact tables by month and author, and return per-partition totals."""
    activity = Activity(spark, data_dir)
    warehouse = Warehouse.at(spark, target)

    def publish_and_summarize(fact: layout.PartitionedFact) -> DataFrame:
        df = activity.relation(fact.model.name, settings)
        return layout.compute_partition_totals(
            fact, layout.publish_partitioned(fact, df, warehouse)
        )

    totals = run_concurrently(spark, publish_and_summarize, layout.PARTITIONED_FACTS)
    return union_with_source(
        "table_name", {fact.model.name: df for fact, df in totals.items()}
    )


def stg_commits_incremental(
    spark: SparkSession,
    data_dir: str,
    since: datetime = FIRST_INCREMENT,
    target: str | None = None,
) -> DataFrame:
    """Merge commits loaded at or after ``since`` into staging, and report each row's merge action.

    The increment is applied twice to simulate a scheduler retry; the second pass is a no-op.
    """
    stage = incremental.IncrementalStage(
        resolve_work_folder(spark, "staging", target), COMMITS
    )
    increment = LoadWindow(since=since)
    stage.catch_up(
        RawStore.at(spark, data_dir), [LoadWindow(until=since), increment, increment]
    )
    return incremental.classify_merge_actions(stage.read(), since)


def stg_pull_requests_incremental(
    spark: SparkSession,
    data_dir: str,
    since: datetime = FIRST_INCREMENT,
    target: str | None = None,
) -> DataFrame:
    """Upsert pull request snapshots month by month, resuming from the checkpoint in ``target``."""
    raw_store = RawStore.at(spark, data_dir)
    stage = incremental.IncrementalStage(
        resolve_work_folder(spark, "staging", target), PULL_REQUESTS
    )
    increments = incremental.get_monthly_load_windows(raw_store, PULL_REQUESTS, since)
    stage.catch_up(raw_store, [LoadWindow(until=since), *increments])
    return stage.read()


def stg_issues_incremental(
    spark: SparkSession,
    data_dir: str,
    since: datetime = FIRST_INCREMENT,
    target: str | None = None,
) -> DataFrame:
    """Stage the latest issue loads first, then backfill the previous year, then all older loads."""
    stage = incremental.IncrementalStage(
        resolve_work_folder(spark, "staging", target), ISSUES
    )
    prior_year_start = utc(since.year - 1)
    windows = [
        LoadWindow(since),
        LoadWindow(prior_year_start, since),
        LoadWindow(until=prior_year_start),
    ]
    stage.catch_up(RawStore.at(spark, data_dir), windows)
    return stage.read().drop("first_loaded_at")


def issues_monthly_restatement(
    spark: SparkSession,
    data_dir: str,
    since: datetime = FIRST_INCREMENT,
    settings: Settings = PINNED_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Restate the changed months of the monthly issue fact table, and report the differences.

    If the table does not exist, it is first bootstrapped as of ``since``.
    """
    raw_store = RawStore.at(spark, data_dir)
    warehouse = Warehouse.at(spark, target)
    stage = incremental.IncrementalStage(
        warehouse.root / incremental.INCREMENTS, ISSUES
    )
    monthly_table = warehouse.stored(FACT_ISSUES_MONTHLY.name)
    if not monthly_table.exists():
        prior_issues_df = staging.stage(
            raw_store.read(ISSUES, LoadWindow(until=since)), ISSUES
        )
        baseline_df = kpis.issue_resolution(
            prior_issues_df, replace(settings, now=since)
        )
        warehouse.publish(FACT_ISSUES_MONTHLY, baseline_df)
    stage.catch_up(raw_store)
    changes_df = incremental.restate(
        monthly_table, kpis.issue_resolution(stage.read(), settings)
    )
    warehouse.register(FACT_ISSUES_MONTHLY)
    return changes_df
