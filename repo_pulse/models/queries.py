"""Entry points for individual models.

Each takes a Spark session and a data directory. Those with a ``target`` parameter publish their
table and its descriptions to the warehouse at that location, or by default to a new warehouse in
the cluster's shared directory. They then run the table's tests, log and store the results, and
return the published table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from repo_pulse.models import catalog, history, kpis, marts
from repo_pulse.models.activity import Activity
from repo_pulse.plans.build import build_single_model
from repo_pulse.plans.warehouse import Warehouse
from repo_pulse.settings import PINNED_SETTINGS, Settings
from repo_pulse.sources.raw_store import RawStore


def _published(
    model: catalog.Model,
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    settings: Settings = PINNED_SETTINGS,
) -> DataFrame:
    return build_single_model(
        model, Activity(spark, data_dir), Warehouse.at(spark, target), settings
    )


def stg_commits(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish one typed row per commit, with its merge and bot flags."""
    return _published(catalog.STG_COMMITS, spark, data_dir, target)


def stg_pull_requests(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish one typed row per pull request, in its latest loaded state."""
    return _published(catalog.STG_PULL_REQUESTS, spark, data_dir, target)


def stg_issues(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish one typed row per issue, with its labels as JSON."""
    return _published(catalog.STG_ISSUES, spark, data_dir, target)


def int_pull_requests(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the view that adds the merge flag and cycle time to staged pull requests."""
    return _published(catalog.INT_PULL_REQUESTS, spark, data_dir, target)


def int_issues(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the view that adds the closed flag and resolution time to staged issues."""
    return _published(catalog.INT_ISSUES, spark, data_dir, target)


def dim_contributors(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Publish all commit and pull request authors with their latest login, bot flag and activity."""
    return _published(catalog.DIM_CONTRIBUTORS, spark, data_dir, target, settings)


def dim_users(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish every account with any activity, including those that only open issues."""
    return _published(catalog.DIM_USERS, spark, data_dir, target)


def dim_repositories(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Publish every repository with its total and open counts and last contribution time."""
    return _published(catalog.DIM_REPOSITORIES, spark, data_dir, target, settings)


def fact_pull_requests(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish every pull request with its merge flag and cycle time."""
    return _published(catalog.FACT_PULL_REQUESTS, spark, data_dir, target)


def fact_pull_request_sizes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish every pull request with its size and whether its details need to be refetched."""
    return _published(catalog.FACT_PULL_REQUEST_SIZES, spark, data_dir, target)


def fact_issues(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish every issue with its closed flag, resolution time and labels."""
    return _published(catalog.FACT_ISSUES, spark, data_dir, target)


def fact_issues_monthly(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Publish issues opened and closed per month, their ratio and its month-over-month change."""
    return _published(catalog.FACT_ISSUES_MONTHLY, spark, data_dir, target, settings)


def fact_pull_requests_monthly(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Publish merges per month, their mean cycle time in hours and its month-over-month change."""
    return _published(
        catalog.FACT_PULL_REQUESTS_MONTHLY, spark, data_dir, target, settings
    )


def mart_contributor_concentration(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Publish the minimum number of authors covering 80% of each quarter's merged pull requests."""
    return _published(
        catalog.MART_CONTRIBUTOR_CONCENTRATION, spark, data_dir, target, settings
    )


def mart_contributor_activity(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Publish each active human contributor's pull requests, merge rate, cycle time and issues."""
    activity_df = _published(
        catalog.MART_CONTRIBUTOR_ACTIVITY, spark, data_dir, target, settings
    )
    return marts.sort_by_activity(activity_df)


def issue_state_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish each version of an issue's state and labels, with its observed validity period."""
    return _published(catalog.ISSUE_STATE_HISTORY, spark, data_dir, target)


def contributor_login_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the login history of renamed accounts. The dimensions keep only one login each."""
    return history.build_login_history(RawStore.at(spark, data_dir).tables())


def repo_issues_monthly(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    warehouse: str | None = None,
) -> DataFrame:
    """Compute monthly issue resolution metrics per repository."""
    reader = Activity(spark, data_dir, warehouse=warehouse)
    return kpis.issue_resolution(reader.issue_times, settings, by=["repo_id"])


def repo_pull_requests_monthly(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    warehouse: str | None = None,
) -> DataFrame:
    """Compute monthly cycle time per repository."""
    reader = Activity(spark, data_dir, warehouse=warehouse)
    return kpis.cycle_time(reader.pull_requests, settings, by=["repo_id"])


def repo_contributor_concentration(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    percents: Sequence[int] = (50, 80, 90),
    warehouse: str | None = None,
) -> DataFrame:
    """Compute contributor concentration per repository at several thresholds."""
    reader = Activity(spark, data_dir, warehouse=warehouse)
    prs_with_number = reader.pull_requests.filter("pr_number IS NOT NULL")
    return kpis.concentration(prs_with_number, settings, ["repo_id"], percents)
