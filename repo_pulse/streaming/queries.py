"""Entry points that run a streaming job on all available input and return its output table.

The job's tables and checkpoint are stored in ``target``. Later calls with the same target read
only new files, at most ``batch_files`` per micro-batch. To run a job continuously instead, call
``start`` with a trigger interval on a job built by ``streaming.models``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repo_pulse.entities import COMMITS, PULL_REQUESTS
from repo_pulse.settings import PINNED_SETTINGS, Settings
from repo_pulse.sources.storage import resolve_work_folder
from repo_pulse.sources.tables import Feed, read_stream
from repo_pulse.streaming import landing, models


def stream_land_pages(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Ingest API response pages into the three raw tables with exactly-once semantics."""
    pages_df = read_stream(spark, data_dir, "api_pages", batch_files)
    return landing.land_pages(
        pages_df, resolve_work_folder(spark, "stream", target)
    ).catch_up()


def stream_stg_pull_requests(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_files: int | None = None,
    buckets: int = models.DEFAULT_BUCKETS,
) -> DataFrame:
    """Update the pull request staging table, handling late and duplicate snapshots."""
    feed = Feed(spark, data_dir, batch_files)
    folder = resolve_work_folder(spark, "stream", target)
    return models.build_staging_job(feed, PULL_REQUESTS, folder, buckets).catch_up()


def stream_issues_monthly(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_files: int | None = None,
    buckets: int = models.DEFAULT_BUCKETS,
) -> DataFrame:
    """Update monthly issue counts per repository, retracting counts when an issue reopens."""
    feed = Feed(spark, data_dir, batch_files)
    folder = resolve_work_folder(spark, "stream", target)
    return models.issues_monthly(feed, folder, buckets).catch_up()


def stream_dim_contributors(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_files: int | None = None,
    settings: Settings = PINNED_SETTINGS,
    buckets: int = models.DEFAULT_BUCKETS,
) -> DataFrame:
    """Update the contributor dimension from the commit and pull request streams."""
    feed = Feed(spark, data_dir, batch_files)
    folder = resolve_work_folder(spark, "stream", target)
    return models.build_contributors_job(feed, folder, settings, buckets).catch_up()


def stream_commit_daily_counts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Count commits per repository and day, deduplicating across loads."""
    raw_df = read_stream(spark, data_dir, COMMITS.table, batch_files)
    return models.commit_daily_counts(
        raw_df, resolve_work_folder(spark, "stream", target)
    ).catch_up()


def stream_pull_request_transitions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_files: int | None = None,
    buckets: int = models.DEFAULT_BUCKETS,
) -> DataFrame:
    """Track pull request state transitions, such as ready, merged or reopened."""
    feed = Feed(spark, data_dir, batch_files)
    folder = resolve_work_folder(spark, "stream", target)
    return models.build_pull_request_transitions_job(feed, folder, buckets).catch_up()
