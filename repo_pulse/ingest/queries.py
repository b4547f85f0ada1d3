"""Entry points for running and auditing loads.

Each takes a session and a data folder, and never modifies that folder: loads write to a copy of
its raw tables at ``target``, or in the cluster's shared folder. To load in place, use the command
line or ``loader.load_pages``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from repo_pulse.entities import COMMITS, ENTITIES, ISSUES, PULL_REQUESTS, Entity
from repo_pulse.functions.payload import Field, text, with_fields
from repo_pulse.ingest import audits, compaction, details, loader, marks
from repo_pulse.ingest.pages import quarantine_unusable_pages
from repo_pulse.operators.frames import union_by_entity
from repo_pulse.session import run_concurrently
from repo_pulse.settings import PINNED_SETTINGS, Settings
from repo_pulse.sources.raw_store import LoadRun, RawStore
from repo_pulse.sources.storage import materialize, resolve_work_folder
from repo_pulse.sources.tables import (
    read_detail_responses,
    read_pages,
    read_repositories,
)


def load_activity_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Load new commits, pull requests and issues; report counts and watermarks per repository."""
    pages = read_pages(spark, data_dir)
    run = LoadRun(settings.now)
    store = _clone_raw_store(spark, data_dir, target)
    loads = loader.load_pages(pages, store, run, settings.start_date)
    return loader.build_run_report(loads, pages, settings.start_date)


def load_commits(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Append and return the commits that are undated or newer than their watermark."""
    return _load_entity(
        COMMITS, spark, data_dir, settings, target, author_id=text("author.id")
    )


def load_pull_requests(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Append and return a snapshot of each pull request updated after its watermark."""
    return _load_entity(
        PULL_REQUESTS, spark, data_dir, settings, target, state=text("state")
    )


def load_issues(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Append and return a snapshot of each updated or undated issue.

    Pull requests that appear in issue listings are dropped, and their count is logged.
    """
    return _load_entity(ISSUES, spark, data_dir, settings, target, title=text("title"))


def load_pull_request_details(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Append fetched sizes where they are missing or stale, and report which still need fetching."""
    responses = read_detail_responses(spark, data_dir)
    run = LoadRun(settings.now)
    folder = resolve_work_folder(spark, "raw", target)
    store = RawStore.at(spark, data_dir).clone(folder, details.TABLES)
    return details.load_details(responses, store, run)


def load_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    target: str | None = None,
    attempts: Sequence[Sequence[Entity]] = ((COMMITS,), ENTITIES, ENTITIES),
) -> DataFrame:
    """Simulate restarting an interrupted load, and report table growth per attempt.

    ``attempts`` lists the entities that each attempt completes. By default the first stops after
    the commits, the second finishes the load and the third finds no new records.
    """
    pages = read_pages(spark, data_dir)
    store = _clone_raw_store(spark, data_dir, target)
    runs = [LoadRun(settings.now + timedelta(minutes=n)) for n in range(len(attempts))]
    for run, entities in zip(runs, attempts):
        loader.load_pages(pages, store, run, settings.start_date, entities)
    return loader.compute_growth_by_run(
        union_by_entity(store.tables()), runs
    ).selectExpr(
        "run_no AS attempt", "entity", "rows_appended", "total_rows", "distinct_records"
    )


def load_daily_runs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Backfill new raw tables with one run per day of landed pages, and report growth per run."""
    store = RawStore(resolve_work_folder(spark, "raw", target)).create()
    runs = loader.load_day_by_day(
        read_pages(spark, data_dir), store, settings.start_date
    )
    return loader.compute_growth_by_run(
        marks.extract_all_item_dates(store.tables()), runs
    ).drop("run_no")


def high_water_marks(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Return the watermark the fetcher should resume from, for every repository and entity.

    If loads were written to a copy of the raw tables, pass its location as ``target``.
    """
    store = (
        _clone_raw_store(spark, data_dir, target)
        if target
        else RawStore.at(spark, data_dir)
    )
    return marks.get_watermarks(store, read_repositories(spark, data_dir), settings)


def load_page_audit(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count failed, truncated and missing pages per listing, and quarantine the unusable ones."""
    elements = audits.explode_page_elements(read_pages(spark, data_dir))
    elements = materialize(elements, resolve_work_folder(spark, "elements"))
    quarantine_unusable_pages(
        elements, resolve_work_folder(spark, "quarantine", target), LoadRun().batch_id
    )
    return audits.audit_listings(elements)


def load_missed_records(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return fetched records that the watermarks would skip although that version is not stored."""
    raw_tables = RawStore.at(spark, data_dir).tables()
    return audits.find_missed_records(
        read_pages(spark, data_dir), raw_tables, settings.start_date
    )


def load_missed_repair(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Backfill and return the latest fetched version of each record skipped by the watermarks.

    All of these records are at or below their watermark, so the backfill does not advance it.
    """
    pages = read_pages(spark, data_dir)
    run = LoadRun(settings.now)
    store = _clone_raw_store(spark, data_dir, target)
    missed_records = audits.find_missed_records(
        pages, store.tables(), settings.start_date
    )
    missed_records = materialize(missed_records, resolve_work_folder(spark, "missed"))

    def backfill_entity(entity: Entity) -> DataFrame:
        store.append(
            entity, audits.get_latest_missed_items(pages, missed_records, entity), run
        )
        return store.read_run(entity, run)

    appended_by_entity = run_concurrently(spark, backfill_entity, ENTITIES)
    return marks.extract_all_item_dates(appended_by_entity).select(
        "entity", "repo_id", "record_id", "item_date"
    )


def load_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise what each run stored, to detect interrupted runs, reloads and duplicate fetches."""
    return audits.audit_batches(RawStore.at(spark, data_dir).tables())


def raw_snapshot_compaction(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the raw tables with their snapshots deduplicated, and report the savings per day."""
    source_store = RawStore.at(spark, data_dir)
    target_store = RawStore(resolve_work_folder(spark, "raw", target))

    def compact_entity(entity: Entity) -> DataFrame:
        raw_df = source_store.read(entity)
        target_store.fill(entity, compaction.deduplicate_snapshots(raw_df))
        return compaction.compute_compaction_savings(raw_df, target_store.read(entity))

    return union_by_entity(run_concurrently(spark, compact_entity, ENTITIES))


def _clone_raw_store(
    spark: SparkSession, data_dir: str, target: str | None
) -> RawStore:
    return RawStore.at(spark, data_dir).clone(resolve_work_folder(spark, "raw", target))


def _load_entity(
    entity: Entity,
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    target: str | None,
    **extra_fields: Field,
) -> DataFrame:
    store = _clone_raw_store(spark, data_dir, target)
    run = LoadRun(settings.now)
    loader.load_pages(
        read_pages(spark, data_dir), store, run, settings.start_date, [entity]
    )
    fields = {"item_date": text(entity.date_path), **extra_fields}
    appended_df = with_fields(store.read_run(entity, run), fields)
    return appended_df.select("repo_id", "record_id", *fields, "loaded_at", "batch_id")
