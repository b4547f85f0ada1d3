"""Issue analyses. Each takes the current issues and their measures, as in ``fact_issues``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode_outer,
    expr,
    greatest,
    isnull,
    lit,
    product,
    when,
    year,
)

from repo_pulse.functions.labels import extract_label_names
from repo_pulse.functions.periods import period_start, utc_date, elapsed_days, within
from repo_pulse.models.intermediate import build_issue_events, count_issues_by_month
from repo_pulse.operators.frames import join_totals
from repo_pulse.settings import Settings


def compute_resolution_by_label(issues: DataFrame, settings: Settings) -> DataFrame:
    """Compute monthly resolution metrics per label.

    An issue counts under each of its labels, or under null if it has none.
    """
    labelled = issues.withColumn("label", explode_outer(extract_label_names("labels")))
    events = build_issue_events(labelled).filter(
        within("event_at", *settings.complete_months)
    )
    avg_hours = expr(
        "avg(if(is_opening, NULL, resolution_time_hours)) AS avg_resolution_hours"
    )
    return count_issues_by_month(events, ["label"], avg_hours)


def compute_resolution_by_author_kind(
    issues: DataFrame, contributions: DataFrame, settings: Settings
) -> DataFrame:
    """Compute quarterly resolution metrics by author kind at the time the issue was opened.

    The kinds are ``unknown``, ``bot``, ``contributor``, ``later_contributor`` and
    ``reporter_only``, based on the author's first commit or pull request in any repository.
    """
    first_contributions = contributions.groupBy("author_id").agg(
        F.min("contributed_at").alias("debut_at")
    )
    opened = issues.filter(within("created_at", *settings.finished_quarters))
    kind = (
        when(isnull("author_id"), "unknown")
        .when(col("is_bot"), "bot")
        .when(expr("debut_at <= created_at"), "contributor")
        .when(expr("debut_at > created_at"), "later_contributor")
        .otherwise("reporter_only")
    )
    # Fall back to the issue id to avoid skew on null join keys. Those rows ignore any match.
    opened = opened.withColumn("account", coalesce("author_id", "record_id"))
    return (
        join_totals(
            opened,
            first_contributions.withColumnRenamed("author_id", "account"),
            "account",
            "left",
        )
        .groupBy(
            period_start("created_at", "quarter").alias("quarter"),
            kind.alias("author_kind"),
        )
        .agg(
            count("*").alias("issue_count"),
            count_distinct("author_id").alias("author_count"),
            count("closed_at").alias("closed_count"),
            avg("resolution_time_hours").alias("avg_resolution_hours"),
        )
    )


def compute_daily_backlog(issues: DataFrame, settings: Settings) -> DataFrame:
    """Compute each repository's end-of-day backlog for days on which an issue opened or closed.

    A close time earlier than the creation time is clamped to the creation time, so the backlog is
    never negative. Events after ``settings.now`` are ignored.
    """
    closed_at = when(
        col("closed_at") <= settings.now, greatest("created_at", "closed_at")
    )
    snapshot = issues.filter(col("created_at") <= settings.now).withColumn(
        "closed_at", closed_at
    )
    running_window = Window.partitionBy("repo_id").orderBy("activity_date")
    return (
        build_issue_events(snapshot)
        .groupBy("repo_id", utc_date("event_at").alias("activity_date"))
        .agg(
            expr("count_if(is_opening) AS opened_count"),
            expr("count_if(NOT is_opening) AS closed_count"),
        )
        .withColumn(
            "backlog", F.sum(expr("opened_count - closed_count")).over(running_window)
        )
    )


def find_closure_bursts(issues: DataFrame, settings: Settings) -> DataFrame:
    """Find the two-day window with the most issue closures per repository and month.

    A window must start on a day with a closure and is truncated at month end. Ties go to the
    earliest window.
    """
    closures = issues.filter(within("closed_at", *settings.complete_months)).select(
        "repo_id",
        "author_id",
        period_start("closed_at", "month").alias("month"),
        utc_date("closed_at").alias("day"),
    )
    # Each closure falls in two windows: one starting that day and one starting the day before.
    window_counts = (
        closures.selectExpr("*", "explode(array(day, date_sub(day, 1))) AS start")
        .groupBy("repo_id", "month", "start")
        .agg(
            expr("count_if(day = start) AS on_first_day"),
            count("*").alias("closed"),
            count_distinct("author_id").alias("authors"),
        )
        .filter("on_first_day > 0")
    )
    return (
        window_counts.groupBy("repo_id", "month")
        .agg(
            F.sum("on_first_day").alias("closed_count"),
            expr("max(struct(closed, -unix_date(start), start, authors)) AS burst"),
        )
        .selectExpr(
            "repo_id",
            "month",
            "closed_count",
            "burst.start AS burst_start",
            "burst.closed AS burst_closed",
            "burst.authors AS burst_authors",
            "burst.closed / closed_count AS burst_share",
        )
    )


def compute_resolution_curve(issues: DataFrame, settings: Settings) -> DataFrame:
    """Compute the Kaplan-Meier curve of the share of issues open after N days, by year opened.

    Open issues are right-censored: they remain at risk for as long as they have been observed. The
    window functions run on pre-aggregated data, with one row per duration in days.
    """
    is_closed = coalesce(col("closed_at") <= settings.now, lit(False))
    duration = when(is_closed, elapsed_days("created_at", "closed_at")).otherwise(
        elapsed_days("created_at", settings.now)
    )
    year_window = Window.partitionBy("opened_year")
    return (
        issues.filter(col("created_at").between(settings.start, settings.now))
        .filter("closed_at IS NULL OR closed_at >= created_at")
        .groupBy(
            year(utc_date("created_at")).alias("opened_year"),
            duration.alias("duration_days"),
        )
        .agg(count_if(is_closed).alias("closed_count"), count("*").alias("observed"))
        .withColumn(
            "at_risk",
            F.sum("observed").over(year_window.orderBy(desc("duration_days"))),
        )
        .filter("closed_count > 0")
        .withColumn("staying", expr("1 - closed_count / at_risk"))
        .withColumn(
            "share_open", product("staying").over(year_window.orderBy("duration_days"))
        )
        .drop("observed", "staying")
    )
