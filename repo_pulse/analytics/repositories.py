"""Per-repository analyses: monthly KPIs, open work aging, yearly trends and commit activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, count_if, expr, struct

from repo_pulse.entities import ISSUES, PULL_REQUESTS
from repo_pulse.functions.periods import period_start, elapsed_days, within
from repo_pulse.models.intermediate import build_issue_events, filter_reviewable
from repo_pulse.operators.frames import union_by_entity, union_all
from repo_pulse.operators.ranking import count_covering_members
from repo_pulse.settings import Settings, add_months

IDLE_DAYS = 90
AGE_BAND = """CASE WHEN age < 7 THEN 'week' WHEN age < 30 THEN 'month' WHEN age < 90 THEN 'quarter'
    WHEN age < 365 THEN 'year' WHEN age >= 365 THEN 'older' ELSE 'unknown' END"""
TREND = """CASE WHEN merged_prs = 0 THEN 'dormant'
    WHEN merged_prs_before = 0 THEN if(merged_prs_earlier = 0, 'new', 'revived')
    WHEN merged_prs < merged_prs_before AND authors < authors_before THEN 'narrowing'
    WHEN 2 * merged_prs <= merged_prs_before THEN 'declining'
    WHEN merged_prs > merged_prs_before AND authors > authors_before THEN 'widening'
    ELSE 'steady' END"""


def build_monthly_calendar(
    repositories: DataFrame,
    calendar: DataFrame,
    issues: DataFrame,
    pull_requests: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Build a row per listed repository and month in ``marts.months``, zero-filling idle months.

    Each repository's counts are shuffled as a single map, bounded in size by the calendar. Empty
    months, which make up most of the output, are therefore generated after the last shuffle.
    """
    merges = filter_reviewable(pull_requests).selectExpr(
        "repo_id", "merged_at AS event_at"
    )
    events = union_all(
        [build_issue_events(issues).select("repo_id", "event_at", "is_opening"), merges]
    )
    monthly_counts = (
        events.filter(within("event_at", *settings.complete_months))
        .groupBy("repo_id", period_start("event_at", "month").alias("month"))
        .agg(
            struct(
                expr("count_if(is_opening) AS opened"),
                expr("count_if(NOT is_opening) AS closed"),
                expr("count_if(is_opening IS NULL) AS merged"),
            ).alias("counts")
        )
        .groupBy("repo_id")
        .agg(expr("map_from_entries(collect_list(struct(month, counts))) AS series"))
    )
    months = calendar.agg(collect_list(struct("month", "previous_month"))).scalar()
    ratio, previous_ratio = (
        f"try_divide(series[{month}].closed, series[{month}].opened)"
        for month in ("month", "previous_month")
    )
    return (
        repositories.join(monthly_counts, "repo_id", "left")
        .select("repo_id", "series", months.alias("months"))
        .selectExpr("repo_id", "series", "inline(months)")
        .selectExpr(
            "repo_id",
            "month",
            "coalesce(series[month].opened, 0) AS opened_count",
            "coalesce(series[month].closed, 0) AS closed_count",
            "coalesce(series[month].merged, 0) AS merged_prs",
            f"{ratio} AS closed_to_opened_ratio",
            f"{ratio} - {previous_ratio} AS ratio_mom_change",
        )
    )


def compute_open_work_aging(
    issues: DataFrame, pull_requests: DataFrame, settings: Settings
) -> DataFrame:
    """Count open issues and pull requests, and how many are idle, per repository and age band."""
    columns = [
        "repo_id",
        elapsed_days("created_at", settings.now).alias("age"),
        elapsed_days("updated_at", settings.now).alias("quiet_days"),
    ]
    entity_dfs = {ISSUES: issues, PULL_REQUESTS: pull_requests}
    open_dfs = {
        entity: df.filter("state = 'open'").select(columns)
        for entity, df in entity_dfs.items()
    }
    return (
        union_by_entity(open_dfs)
        .groupBy("repo_id", "entity", expr(AGE_BAND).alias("age_band"))
        .agg(
            count("*").alias("open_count"),
            count_if(col("quiet_days") >= IDLE_DAYS).alias("idle_count"),
            F.max("age").alias("max_age_days"),
        )
    )


def compute_yearly_trends(pull_requests: DataFrame, settings: Settings) -> DataFrame:
    """Compare merge, author and core author counts for the last four quarters and the prior four.

    Every repository with a merge in any completed quarter gets a ``trend``. It is ``dormant`` if
    it had no merges in the last year. If it had none in the prior year, it is ``new``, or
    ``revived`` if it had earlier merges. Two trends indicate maintenance mode: ``narrowing`` if
    both merges and authors fell, or else ``declining`` if merges fell by at least half. It is
    ``widening`` if both rose, and ``steady`` otherwise.
    """
    end = settings.current_quarter
    merged_at = col("merged_at")
    years_back = sum(
        (merged_at < add_months(end, -months)).cast("int") for months in (12, 24)
    )
    authors = (
        filter_reviewable(pull_requests)
        .filter(merged_at < end)
        .groupBy("repo_id", years_back.alias("years_back"), "author_id")
        .agg(count("*").alias("prs"))
    )
    yearly_counts = count_covering_members(
        authors, ["repo_id", "years_back"], "prs", [settings.concentration_pct]
    )
    measures = {
        "merged_prs": "total_weight",
        "authors": "total_members",
        "core": "members_needed",
    }
    period_filters = {"": "years_back = 0", "_before": "years_back = 1"}
    totals = (
        expr(f"sum(if({condition}, {source}, 0)) AS {name}{suffix}")
        for name, source in measures.items()
        for suffix, condition in period_filters.items()
    )
    earlier_merges = expr(
        "sum(if(years_back = 2, total_weight, 0)) AS merged_prs_earlier"
    )
    return (
        yearly_counts.groupBy("repo_id")
        .agg(*totals, earlier_merges)
        .withColumn("trend", expr(TREND))
    )


def compute_commit_activity(commits: DataFrame, settings: Settings) -> DataFrame:
    """Count commits per repository and month authored, split by human, bot and unknown authors."""
    return (
        commits.filter(within("authored_at", *settings.complete_months))
        .groupBy("repo_id", period_start("authored_at", "month").alias("month"))
        .agg(
            expr("count(*) AS commit_count"),
            expr("count_if(is_merge_commit) AS merge_commits"),
            expr("count_if(NOT is_bot) AS human_commits"),
            expr("count_if(is_bot) AS bot_commits"),
            expr("count_if(is_bot IS NULL) AS unknown_commits"),
            expr("count(DISTINCT if(NOT is_bot, author_id, NULL)) AS human_authors"),
        )
        .withColumn("bot_share", expr("bot_commits / commit_count"))
    )
