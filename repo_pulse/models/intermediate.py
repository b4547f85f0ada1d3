"""Business rules shared by several marts and analyses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, expr, try_divide

from repo_pulse.entities import COMMITS, ISSUES, PULL_REQUESTS
from repo_pulse.functions.periods import SECONDS_PER_HOUR, elapsed_sql, period_start
from repo_pulse.operators.frames import union_by_entity

# Row-level measures are SQL strings because the catalog view definitions also use them.
PULL_REQUEST_MEASURES = (
    "merged_at IS NOT NULL AS is_merged",
    f"{elapsed_sql('created_at', 'merged_at', SECONDS_PER_HOUR)} AS cycle_time_hours",
)
ISSUE_MEASURES = (
    "closed_at IS NOT NULL AS is_closed",
    f"{elapsed_sql('created_at', 'closed_at', SECONDS_PER_HOUR)} AS resolution_time_hours",
)


def with_pull_request_measures(staged_df: DataFrame) -> DataFrame:
    """Add ``is_merged`` and ``cycle_time_hours`` to staged pull requests."""
    return staged_df.selectExpr("*", *PULL_REQUEST_MEASURES)


def with_issue_measures(staged_df: DataFrame) -> DataFrame:
    """Add ``is_closed`` and ``resolution_time_hours`` to staged issues."""
    return staged_df.selectExpr("*", *ISSUE_MEASURES)


def filter_reviewable(pull_requests: DataFrame) -> DataFrame:
    """Exclude draft and bot-authored pull requests, and those where either flag is null."""
    return pull_requests.filter("NOT is_draft AND NOT is_bot")


def contributions(
    commits: DataFrame,
    pull_requests: DataFrame,
    issues: DataFrame | None = None,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Union commits, pull requests and optionally issues into one row per contribution.

    Each row has the author, repository, record type (``entity``) and timestamp
    (``contributed_at``). ``extra`` lists additional columns to keep, which are null for entities
    that lack them.
    """
    columns = ["record_id", "repo_id", "author_id", "author_login", "is_bot", *extra]

    def select_contribution_columns(df: DataFrame, timestamp_col: str) -> DataFrame:
        available_columns = (name for name in columns if name in df.columns)
        return df.selectExpr(*available_columns, f"{timestamp_col} AS contributed_at")

    dfs_by_entity = {
        COMMITS: select_contribution_columns(commits, "authored_at"),
        PULL_REQUESTS: select_contribution_columns(pull_requests, "created_at"),
    }
    if issues is not None:
        dfs_by_entity[ISSUES] = select_contribution_columns(issues, "created_at")
    return union_by_entity(dfs_by_entity)


def get_human_activity_periods(
    contributions_df: DataFrame, period: Column
) -> DataFrame:
    """Return the distinct (``author_id``, ``period``) pairs in which a human contributed.

    An account is human if its bot flag is false on at least one contribution, even one without
    a timestamp, and never true. The window that checks this has at most one row per period in
    each partition.
    """
    return (
        contributions_df.filter("author_id IS NOT NULL")
        .groupBy("author_id", period.alias("period"))
        .agg(bool_or("is_bot").alias("is_bot"))
        .withColumn("is_bot", bool_or("is_bot").over(Window.partitionBy("author_id")))
        .filter("NOT is_bot AND period IS NOT NULL")
        .drop("is_bot")
    )


def accounts(contributions_df: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate contributions to one row per account, including any additional ``measures``.

    The login comes from the latest contribution, with ties broken by the greatest login. An
    account is a bot if any of its contributions is flagged. All aggregates support partial
    aggregation, so a very active account shuffles only one row per task.
    """
    return (
        contributions_df.filter("author_id IS NOT NULL")
        .groupBy("author_id")
        .agg(
            expr(
                "max(struct(contributed_at, author_login)).author_login AS author_login"
            ),
            bool_or("is_bot").alias("is_bot"),
            F.min("contributed_at").alias("first_contribution_at"),
            F.max("contributed_at").alias("last_contribution_at"),
            *measures,
        )
    )


def build_issue_events(issues: DataFrame) -> DataFrame:
    """Unpivot issues into open and close events, with ``event_at`` and ``is_opening``.

    Counting events takes one scan and one shuffle, whereas joining two series would take two.
    """
    unpivot_expr = (
        "stack(2, created_at, true, closed_at, false) AS (event_at, is_opening)"
    )
    return issues.selectExpr("*", unpivot_expr).filter("event_at IS NOT NULL")


def build_closing_measures(opened: Column, closed: Column) -> list[Column]:
    """Return both counts under their published names, plus their ratio (null if none opened)."""
    ratio = try_divide(closed, opened).alias("closed_to_opened_ratio")
    return [opened.alias("opened_count"), closed.alias("closed_count"), ratio]


def count_issues_by_month(
    events: DataFrame, by: Sequence[str], *measures: Column
) -> DataFrame:
    """Count opened and closed issues per ``month`` and compute their ratio.

    ``events`` is the output of ``build_issue_events``. Months without events have no row.
    """
    opened = count_if("is_opening")
    closed = count_if(~col("is_opening"))
    return events.groupBy(*by, period_start("event_at", "month").alias("month")).agg(
        *build_closing_measures(opened, closed), *measures
    )
