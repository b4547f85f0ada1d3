"""The three KPIs. ``by`` lists grouping columns, such as ``repo_id``, with one series per group.

Incomplete periods are excluded because they would bias every trend downward.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count

from repo_pulse.functions.periods import period_start, within
from repo_pulse.models.intermediate import (
    build_issue_events,
    count_issues_by_month,
    filter_reviewable,
)
from repo_pulse.operators.ranking import count_covering_members
from repo_pulse.operators.sequences import monthly_change
from repo_pulse.settings import Settings


def issue_resolution(
    issues: DataFrame, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the monthly ratio of closed to opened issues. Above 1 means the backlog shrank.

    Issues opened by bots are included, since they still represent work. Months without events
    have no row, and the first row's change is null even if there is earlier data.
    """
    events = build_issue_events(issues).filter(
        within("event_at", *settings.complete_months)
    )
    return with_ratio_change(count_issues_by_month(events, by), by)


def with_ratio_change(monthly_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``ratio_mom_change`` to a monthly series of closed-to-opened ratios."""
    return monthly_df.withColumn(
        "ratio_mom_change", monthly_change("closed_to_opened_ratio", by)
    )


def get_merges_by_month(pull_requests: DataFrame, settings: Settings) -> DataFrame:
    """Return reviewable pull requests merged in a complete month, with a ``month`` column."""
    merged_prs = filter_reviewable(pull_requests).filter(
        within("merged_at", *settings.complete_months)
    )
    return merged_prs.withColumn("month", period_start("merged_at", "month"))


def get_merges_by_quarter(pull_requests: DataFrame, settings: Settings) -> DataFrame:
    """Return reviewable pull requests merged in a complete quarter, with a ``quarter`` column."""
    merged_prs = filter_reviewable(pull_requests).filter(
        within("merged_at", *settings.finished_quarters)
    )
    return merged_prs.withColumn("quarter", period_start("merged_at", "quarter"))


def cycle_time(
    pull_requests: DataFrame, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    """Average the pull request cycle times, each in whole hours, by merge month."""
    return (
        get_merges_by_month(pull_requests, settings)
        .groupBy(*by, "month")
        .agg(
            count("pr_number").alias("total_merged_prs"),
            avg("cycle_time_hours").alias("avg_cycle_time_hours"),
        )
        .withColumn("cycle_time_mom_change", monthly_change("avg_cycle_time_hours", by))
    )


def concentration(
    pull_requests: DataFrame,
    settings: Settings,
    by: Sequence[str] = (),
    percents: Sequence[int] | None = None,
) -> DataFrame:
    """Count the fewest contributors who account for a given percentage of merged pull requests.

    Returns one row per quarter and threshold. All pull requests with an unknown author are
    attributed to a single author.
    """
    author_counts = (
        get_merges_by_quarter(pull_requests, settings)
        .groupBy(*by, "quarter", "author_id")
        .agg(count("pr_number").alias("merged_prs"))
    )
    percents = [settings.concentration_pct] if percents is None else percents
    return count_covering_members(
        author_counts, [*by, "quarter"], "merged_prs", percents
    ).withColumnsRenamed(
        {
            "total_weight": "total_quarter_prs",
            "total_members": "total_contributors",
            "members_needed": "contributors_needed",
        }
    )
