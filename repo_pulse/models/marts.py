"""Dimensions and marts other than the KPI series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    dayofmonth,
    desc,
    expr,
    isnull,
    last_day,
    try_divide,
    when,
    year,
)

from repo_pulse.functions.periods import month_from_index, period_start, utc_date
from repo_pulse.models import kpis
from repo_pulse.models.intermediate import accounts, contributions, filter_reviewable
from repo_pulse.operators.frames import union_all
from repo_pulse.settings import Settings, month_number

_COUNTS_BY_ENTITY = (
    "count_if(entity = 'commits') AS commit_count",
    "count_if(entity = 'pull_requests') AS pr_count",
    "count_if(entity = 'issues') AS issue_count",
)


def with_active_flag(accounts_df: DataFrame, settings: Settings) -> DataFrame:
    """Add ``is_active`` to ``intermediate.accounts``; null if no contribution has a timestamp."""
    return accounts_df.withColumn(
        "is_active", col("last_contribution_at") >= settings.active_since
    )


def contributors(
    commits: DataFrame, pull_requests: DataFrame, settings: Settings
) -> DataFrame:
    """Return the accounts that authored a commit or pull request, including bots."""
    return with_active_flag(accounts(contributions(commits, pull_requests)), settings)


def build_dim_users(
    commits: DataFrame, pull_requests: DataFrame, issues: DataFrame
) -> DataFrame:
    """Build the user dimension from all accounts with activity, including issue-only authors."""
    contributions_df = contributions(commits, pull_requests, issues)
    return accounts(contributions_df, *map(expr, _COUNTS_BY_ENTITY)).selectExpr(
        "*",
        "first_contribution_at AS first_activity_at",
        "last_contribution_at AS last_activity_at",
        "commit_count + pr_count > 0 AS is_code_contributor",
    )


def repositories(
    listed: DataFrame,
    commits: DataFrame,
    pull_requests: DataFrame,
    issues: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return every repository that is listed or has records, with its total and open counts."""
    is_code = col("entity") != "issues"
    is_code_to_date = is_code & (col("contributed_at") <= settings.now)
    totals = (
        contributions(commits, pull_requests, issues, extra=["state"])
        .groupBy("repo_id")
        .agg(
            *map(expr, _COUNTS_BY_ENTITY),
            expr("count_if(entity = 'pull_requests' AND state = 'open') AS open_prs"),
            expr("count_if(entity = 'issues' AND state = 'open') AS open_issues"),
            count_distinct(when(is_code, col("author_id"))).alias("contributor_count"),
            F.max(when(is_code_to_date, col("contributed_at"))).alias(
                "last_contribution_at"
            ),
        )
    )
    repos = listed.withColumn("full_name", expr("concat(owner_login, '/', repo_name)"))
    return repos.join(totals, "repo_id", "full").fillna(0)


def months(spark: SparkSession, settings: Settings) -> DataFrame:
    """Build the calendar dimension, with one row per complete month of the reporting period."""
    start, end = map(month_number, settings.complete_months)
    calendar = spark.range(start, end, numPartitions=1).select(
        month_from_index("id").alias("month"),
        month_from_index("id - 1").alias("previous_month"),
    )
    return calendar.withColumns(
        {
            "quarter": period_start("month", "quarter"),
            "year": year(utc_date("month")),
            "days_in_month": dayofmonth(last_day(utc_date("month"))),
        }
    )


def contributor_concentration(
    pull_requests: DataFrame, settings: Settings
) -> DataFrame:
    """Compute contributor concentration across all repositories.

    The output column is named ``contributors_for_80pct`` regardless of the configured threshold.
    """
    quarterly_df = kpis.concentration(pull_requests, settings)
    return quarterly_df.withColumnRenamed(
        "contributors_needed", "contributors_for_80pct"
    )


def build_contributor_activity(
    dim_contributors: DataFrame, pull_requests: DataFrame, issues: DataFrame
) -> DataFrame:
    """Compute all-time pull request and issue metrics for each active human contributor."""
    activity = union_all(
        [
            filter_reviewable(pull_requests).select(
                "author_id", "pr_number", "is_merged", "cycle_time_hours"
            ),
            issues.filter("NOT is_bot").select("author_id", "issue_number"),
        ]
    )
    totals = activity.groupBy("author_id").agg(
        avg("cycle_time_hours").alias("avg_cycle_time_hours"),
        count("pr_number").alias("total_prs"),
        count_if("is_merged").alias("merged_prs"),
        count("issue_number").alias("total_issues_opened"),
    )
    return sort_by_activity(
        dim_contributors.filter("is_active AND NOT is_bot")
        .join(totals, "author_id", "left")
        .fillna(0, ["total_prs", "merged_prs", "total_issues_opened"])
        .withColumn("merge_rate", try_divide("merged_prs", "total_prs"))
    )


def sort_by_activity(activity: DataFrame) -> DataFrame:
    """Apply the ``build_contributor_activity`` sort order, which is lost when read from files."""
    return activity.orderBy(desc("total_prs"), "author_id")


def build_pull_request_sizes(pull_requests: DataFrame, details: DataFrame) -> DataFrame:
    """Join size metrics to pull requests and mark their details as missing, stale or fresh."""
    sizes = details.filter("NOT is_damaged").selectExpr(
        "record_id",
        "additions",
        "deletions",
        "changed_files",
        "commit_count",
        "additions + deletions AS lines_changed",
        "updated_at AS details_updated_at",
        "true AS has_details",
    )
    status = (
        when(isnull("has_details"), "missing")
        .when(expr("details_updated_at < updated_at"), "stale")
        .otherwise("fresh")
    )
    prs_with_sizes = pull_requests.drop("commit_count").join(sizes, "record_id", "left")
    return prs_with_sizes.withColumn("details_status", status)
