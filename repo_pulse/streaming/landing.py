"""Streaming ingestion of API response pages into the raw tables."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from repo_pulse.entities import ENTITIES, Entity
from repo_pulse.ingest.marks import extract_all_item_dates
from repo_pulse.ingest.pages import (
    classify_pages,
    extract_page_items,
    quarantine_unusable_pages,
)
from repo_pulse.operators.frames import cached
from repo_pulse.session import run_concurrently
from repo_pulse.sources.raw_store import LoadRun, RawStore
from repo_pulse.sources.storage import Location
from repo_pulse.streaming.runner import StreamJob


def land_pages(pages_df: DataFrame, folder: Location) -> StreamJob:
    """Build a job that appends each usable page's items to raw tables in ``folder`` exactly once.

    The checkpoint tracks progress instead of high-water marks, so no items are filtered by date.
    Unusable pages are quarantined. The result counts the stored ``copies`` of each record.
    """
    store = RawStore(folder).create()

    def process_batch(batch_df: DataFrame, label: str) -> None:
        run = _get_or_create_load_run(folder / "runs", label)

        def append_items(entity: Entity) -> None:
            store.append(
                entity,
                extract_page_items(classified_df, entity).filter("NOT is_stray"),
                run,
            )

        with cached(classify_pages(batch_df)) as classified_df:
            quarantine_unusable_pages(classified_df, folder, run.batch_id)
            run_concurrently(batch_df.sparkSession, append_items, ENTITIES)

    def read_result() -> DataFrame:
        return (
            extract_all_item_dates(store.tables())
            .groupBy("entity", "repo_id", "record_id")
            .agg(count("*").alias("copies"), F.max("item_date").alias("newest_date"))
        )

    return StreamJob(pages_df, folder, process_batch, read_result)


def _get_or_create_load_run(runs_folder: Location, label: str) -> LoadRun:
    """Return the batch's load run, persisting it first so that retries skip completed appends."""
    if not (runs_folder / label).exists():
        runs_folder.add_text(label, f"{datetime.now(UTC).isoformat()} {uuid.uuid4()}")
    loaded_at, batch_id = (runs_folder / label).read_text().split()
    return LoadRun(datetime.fromisoformat(loaded_at), batch_id)
