"""Analyses of merged pull requests. Like the KPIs, they exclude drafts and bots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, expr, lag

from repo_pulse.functions.periods import month_index, period_start
from repo_pulse.models.kpis import get_merges_by_month, get_merges_by_quarter
from repo_pulse.operators.ranking import (
    exact_percentile,
    rank_covering_members,
    with_positions,
)
from repo_pulse.settings import Settings

SIZE_BAND = """CASE WHEN lines_changed < 10 THEN 'xs' WHEN lines_changed < 100 THEN 's'
    WHEN lines_changed < 1000 THEN 'm' WHEN lines_changed >= 1000 THEN 'l' ELSE 'unknown' END"""


def compute_cycle_time_by_size(
    sized_pull_requests: DataFrame, settings: Settings
) -> DataFrame:
    """Compute monthly cycle time per lines-changed band from ``marts.build_pull_request_sizes``."""
    month_total = F.sum("merged_prs").over(Window.partitionBy("month"))
    return (
        get_merges_by_month(sized_pull_requests, settings)
        .groupBy("month", expr(SIZE_BAND).alias("size_band"))
        .agg(count("*").alias("merged_prs"), avg("cycle_time_hours").alias("mean"))
        .select(
            "month",
            "size_band",
            "merged_prs",
            (col("merged_prs") / month_total).alias("month_share"),
            col("mean").alias("avg_cycle_time_hours"),
        )
    )


def compute_cycle_time_by_opening_month(
    pull_requests: DataFrame, settings: Settings
) -> DataFrame:
    """Break down each month's merged pull requests by the month they were opened.

    ``hours_of_mean`` is each group's contribution to the merge month's mean cycle time, and sums
    to that mean. A spike caused by clearing old pull requests appears as a large contribution from
    earlier months.
    """
    month_total = F.sum("merged_prs").over(Window.partitionBy("month"))
    return (
        get_merges_by_month(pull_requests, settings)
        .filter("cycle_time_hours IS NOT NULL")
        .groupBy("month", period_start("created_at", "month").alias("opened_month"))
        .agg(count("*").alias("merged_prs"), F.sum("cycle_time_hours").alias("hours"))
        .withColumns(
            {
                "avg_cycle_time_hours": col("hours") / col("merged_prs"),
                "hours_of_mean": col("hours") / month_total,
            }
        )
        .drop("hours")
    )


def compute_cycle_time_spikes(
    pull_requests: DataFrame, settings: Settings
) -> DataFrame:
    """Compute each month's exact median, p90 and max cycle time, and the mean excluding the max."""
    histogram = (
        get_merges_by_month(pull_requests, settings)
        .filter("cycle_time_hours IS NOT NULL")
        .groupBy("month", col("cycle_time_hours").alias("hours"))
        .agg(count("*").alias("size"), F.min("record_id").alias("record_id"))
    )
    return (
        with_positions(histogram, ["month"], "hours")
        .groupBy("month")
        .agg(
            expr("sum(size) AS merged_prs"),
            expr("sum(hours * size) / sum(size) AS avg_hours"),
            exact_percentile("hours", 50).alias("median_hours"),
            exact_percentile("hours", 90).alias("p90_hours"),
            expr("max(hours) AS max_hours"),
            expr("max_by(record_id, hours) AS slowest_record_id"),
            expr("try_divide(sum(hours * size) - max(hours), sum(size) - 1)").alias(
                "avg_without_slowest"
            ),
        )
    )


def roll_up_merges_by_owner(
    pull_requests: DataFrame, repositories: DataFrame, settings: Settings
) -> DataFrame:
    """Roll up merges by quarter and year, per organisation and overall, with a grand total."""
    rollup_level = """concat(
        if(grouping(owner_login) = 0, 'owner_', ''),
        if(grouping(quarter) = 0, 'quarter', if(grouping(year) = 0, 'year', 'total'))
    )"""
    grouping_sets = [
        ["owner_login", "quarter"],
        ["owner_login", "year"],
        ["quarter"],
        ["year"],
        [],
    ]
    # Pre-aggregate, because grouping sets and distinct counts replicate every input row.
    return (
        get_merges_by_quarter(pull_requests, settings)
        .groupBy("repo_id", "quarter", "author_id")
        .agg(
            count("*").alias("prs"),
            count("cycle_time_hours").alias("timed"),
            F.sum("cycle_time_hours").alias("hours"),
        )
        .join(repositories.select("repo_id", "owner_login"), "repo_id", "left")
        .withColumn("year", period_start("quarter", "year"))
        .groupingSets(grouping_sets, "owner_login", "quarter", "year")
        .agg(
            expr(rollup_level).alias("rollup_level"),
            F.sum("prs").alias("merged_prs"),
            count_distinct("author_id").alias("contributor_count"),
            count_distinct("repo_id").alias("repo_count"),
            expr("try_divide(sum(hours), sum(timed)) AS avg_cycle_time_hours"),
        )
        .selectExpr(
            "rollup_level",
            "owner_login",
            "coalesce(quarter, year) AS period",
            "merged_prs",
            "contributor_count",
            "repo_count",
            "avg_cycle_time_hours",
        )
    )


def find_core_contributors(pull_requests: DataFrame, settings: Settings) -> DataFrame:
    """Find each repository's quarterly core authors and flag those also core the quarter before."""
    authors = (
        get_merges_by_quarter(pull_requests, settings)
        .filter("author_id IS NOT NULL")
        .groupBy("repo_id", "quarter", "author_id")
        .agg(count("*").alias("merged_prs"))
    )
    core_authors = rank_covering_members(
        authors,
        ["repo_id", "quarter"],
        "author_id",
        "merged_prs",
        settings.concentration_pct,
    )
    author_window = Window.partitionBy("repo_id", "author_id").orderBy("quarter")
    months_since_core = month_index("quarter") - lag(month_index("quarter")).over(
        author_window
    )
    return core_authors.select(
        "repo_id",
        "quarter",
        "author_id",
        col("rank").alias("contributor_rank"),
        "merged_prs",
        "running_share",
        months_since_core.eqNullSafe(3).alias("was_core_before"),
    )
