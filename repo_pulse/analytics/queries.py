"""Entry points for the analyses. Each takes a SparkSession and a data directory.

If ``warehouse`` points to a built warehouse, its staged tables are read instead of the raw tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from repo_pulse.analytics import (
    contributors,
    issues,
    lead_time,
    migration,
    networks,
    pull_requests,
    repositories,
    sketches,
)
from repo_pulse.entities import COMMITS
from repo_pulse.models import marts
from repo_pulse.models.activity import Activity
from repo_pulse.models.catalog import DIM_MONTHS
from repo_pulse.plans.warehouse import Warehouse
from repo_pulse.settings import PINNED_SETTINGS, Settings
from repo_pulse.sources.storage import resolve_work_folder
from repo_pulse.sources.versioned import VersionedTable


def issues_by_label_monthly(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    warehouse: str | None = None,
) -> DataFrame:
    """Return monthly issue resolution metrics by label, such as bug or enhancement."""
    reader = Activity(spark, data_dir, warehouse=warehouse)
    return issues.compute_resolution_by_label(reader.issues, settings)


def issues_by_author_kind(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    warehouse: str | None = None,
) -> DataFrame:
    """Compare resolution metrics for issues opened by contributors and non-contributors."""
    reader = Activity(spark, data_dir, warehouse=warehouse)
    return issues.compute_resolution_by_author_kind(
        reader.issues, reader.contributions, settings
    )


def issue_backlog_daily(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    warehouse: str | None = None,
) -> DataFrame:
    """Return each repository's daily backlog of open issues."""
    reader = Activity(spark, data_dir, warehouse=warehouse)
    return issues.compute_daily_backlog(reader.issue_times, settings)


def issue_closure_bursts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    warehouse: str | None = None,
) -> DataFrame:
    """Return the peak two-day closure window per repository and month, to detect bulk clean-ups."""
    reader = Activity(spark, data_dir, warehouse=warehouse)
    return issues.find_closure_bursts(reader.issues, settings)


def issue_resolution_curve(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    warehouse: str | None = None,
) -> DataFrame:
    """Estimate the share of issues still open after N days, accounting for unresolved issues."""
    reader = Activity(spark, data_dir, warehouse=warehouse)
    return issues.compute_resolution_curve(reader.issue_times, settings)


def cycle_time_by_size(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    warehouse: str | None = None,
) -> DataFrame:
    """Return monthly cycle time by size, to distinguish slow months from months of large PRs."""
    reader = Activity(spark, data_dir, warehouse=warehouse)
    return pull_requests.compute_cycle_time_by_size(
        reader.sized_pull_requests, settings
    )


def cycle_time_by_opening_month(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    warehouse: str | None = None,
) -> DataFrame:
    """Break down monthly cycle time by month opened, to show the impact of old pull requests."""
    reader = Activity(spark, data_dir, warehouse=warehouse)
    return pull_requests.compute_cycle_time_by_opening_month(
        reader.pull_requests, settings
    )


def cycle_time_spikes_monthly(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    warehouse: str | None = None,
) -> DataFrame:
    """Return the monthly median, p90 and slowest merge, to explain spikes in cycle time."""
    reader = Activity(spark, data_dir, warehouse=warehouse)
    return pull_requests.compute_cycle_time_spikes(reader.pull_requests, settings)


def merged_prs_rollup(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    warehouse: str | None = None,
) -> DataFrame:
    """Return merge and contributor counts per organisation by quarter and year, with totals."""
    reader = Activity(spark, data_dir, warehouse=warehouse)
    return pull_requests.roll_up_merges_by_owner(
        reader.pull_requests, reader.repositories, settings
    )


def core_contributors_quarterly(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    warehouse: str | None = None,
) -> DataFrame:
    """Return the core authors covering 80% of each repository's merges, and who is newly core."""
    reader = Activity(spark, data_dir, warehouse=warehouse)
    return pull_requests.find_core_contributors(reader.pull_requests, settings)


def repo_monthly_calendar(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    target: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Publish the ``dim_months`` calendar and use it to return gap-filled monthly KPIs."""
    reader = Activity(spark, data_dir, warehouse=warehouse)
    calendar = Warehouse.at(spark, target).publish(
        DIM_MONTHS, marts.months(spark, settings)
    )
    return repositories.build_monthly_calendar(
        reader.repositories, calendar, reader.issues, reader.pull_requests, settings
    )


def open_work_aging(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    warehouse: str | None = None,
) -> DataFrame:
    """Return the age of each repository's open work, which KPIs on completed work do not cover."""
    reader = Activity(spark, data_dir, warehouse=warehouse)
    return repositories.compute_open_work_aging(
        reader.issues, reader.pull_requests, settings
    )


def repo_yearly_trends(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    warehouse: str | None = None,
) -> DataFrame:
    """Return yearly trends showing which repositories are growing or in maintenance mode."""
    reader = Activity(spark, data_dir, warehouse=warehouse)
    return repositories.compute_yearly_trends(reader.pull_requests, settings)


def commit_activity_monthly(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    warehouse: str | None = None,
) -> DataFrame:
    """Return each repository's monthly commit counts, split by human and bot authors."""
    reader = Activity(spark, data_dir, warehouse=warehouse)
    return repositories.compute_commit_activity(reader.commits, settings)


def active_contributors_by_window(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    window_months: Sequence[int] = (1, 3, 6, 12),
    warehouse: str | None = None,
) -> DataFrame:
    """Count active human contributors over time for several trailing windows."""
    reader = Activity(spark, data_dir, warehouse=warehouse)
    return contributors.count_active_contributors_by_window(
        reader.contributions, settings, window_months
    )


def contributor_cohort_retention(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    warehouse: str | None = None,
) -> DataFrame:
    """Return retention by quarter for each quarterly cohort of new contributors."""
    reader = Activity(spark, data_dir, warehouse=warehouse)
    return contributors.compute_cohort_retention(reader.contributions, settings)


def approx_distinct_contributors(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    target: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Store monthly sketches and use them to estimate distinct contributors for each period."""
    reader = Activity(spark, data_dir, warehouse=warehouse)
    sketch_table = VersionedTable(
        resolve_work_folder(spark, "sketches", target) / "monthly_contributors"
    )
    sketch_table.replace(
        sketches.build_monthly_contributor_sketches(reader.contributions, settings)
    )
    return sketches.estimate_distinct_contributors(sketch_table.read())


def approx_duration_quantiles(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate the median and tail quantiles of cycle time and resolution time."""
    reader = Activity(spark, data_dir, warehouse=warehouse)
    return sketches.estimate_duration_quantiles(reader.pull_requests, reader.issues)


def contributor_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group linked emails and accounts, so that commits with no account can be attributed."""
    commits = Activity(spark, data_dir).current(COMMITS, **networks.IDENTITY_FIELDS)
    return networks.resolve_identity_groups(commits)


def repo_communities(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return groups of repositories connected by shared human contributors."""
    reader = Activity(spark, data_dir, warehouse=warehouse)
    return networks.find_communities(reader.contributions)


def repo_contributor_overlap(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return pairs of repositories with overlapping contributors."""
    reader = Activity(spark, data_dir, warehouse=warehouse)
    return networks.compute_contributor_overlap(reader.contributions)


def commit_history_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commit's history depth and flag gaps where commits were never loaded."""
    commits = Activity(spark, data_dir).current(COMMITS, **networks.HISTORY_FIELDS)
    return networks.compute_history_depth(commits)


def pull_request_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merged PR's branch commit count and hours from first commit to merge."""
    reader = Activity(spark, data_dir)
    commits = reader.current(COMMITS, **lead_time.BRANCH_FIELDS)
    return lead_time.compute_lead_times(reader.pull_requests, commits)


def contributor_migration(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    warehouse: str | None = None,
) -> DataFrame:
    """Return contributor retention and migration per repository for the last two complete years."""
    reader = Activity(spark, data_dir, warehouse=warehouse)
    return migration.migration(reader.contributions, settings.now.year - 2)
