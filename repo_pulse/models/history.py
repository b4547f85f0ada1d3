"""Change history built from raw snapshots, including the superseded ones that staging drops."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from repo_pulse.entities import ISSUES, PULL_REQUESTS, Entity
from repo_pulse.functions.accounts import build_author_fields
from repo_pulse.functions.payload import with_fields
from repo_pulse.functions.periods import utc_date
from repo_pulse.models import staging
from repo_pulse.operators.frames import union_by_entity
from repo_pulse.operators.sequences import with_previous
from repo_pulse.operators.snapshots import get_latest_snapshots


def build_issue_history(raw_issues: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each issue's state, close time and labels.

    A version is valid from the load in which it first appeared until the next version appears.
    Each run contributes one snapshot per issue, so window size is bounded by the number of runs.
    """
    valid_snapshots = staging.snapshots(raw_issues, ISSUES).filter("NOT is_damaged")
    issue_window = Window.partitionBy("record_id").orderBy("loaded_at")
    tracked_cols = struct("state", "closed_at", "labels")
    return (
        get_latest_snapshots(valid_snapshots, ["record_id", "loaded_at"])
        .withColumn(
            "is_repeat", tracked_cols.eqNullSafe(lag(tracked_cols).over(issue_window))
        )
        .filter("NOT is_repeat")
        .withColumns(
            {
                "version_no": row_number().over(issue_window).cast("bigint"),
                "valid_from": col("loaded_at"),
                "valid_to": lead("loaded_at").over(issue_window),
            }
        )
    )


def build_login_history(raw: Mapping[Entity, DataFrame]) -> DataFrame:
    """Return each login's first and last load time, for accounts with multiple logins."""
    author_records = union_by_entity(
        {
            entity: with_fields(raw[entity], build_author_fields(entity.account_path))
            for entity in raw
        }
    )
    account_window = Window.partitionBy("author_id")
    recency = struct("last_seen_at", "first_seen_at", "author_login")
    return (
        author_records.filter("author_id IS NOT NULL AND author_login IS NOT NULL")
        .groupBy("author_id", "author_login")
        .agg(
            F.min("loaded_at").alias("first_seen_at"),
            F.max("loaded_at").alias("last_seen_at"),
            count_distinct("entity", "record_id").alias("record_count"),
        )
        .withColumns(
            {
                "is_latest": recency == F.max(recency).over(account_window),
                "login_count": count("*").over(account_window),
            }
        )
        .filter("login_count > 1")
        .drop("login_count")
    )


def extract_pull_request_statuses(raw_pull_requests: DataFrame) -> DataFrame:
    """Derive ``status`` for pull request snapshots with an ``updated_at``. Supports streaming."""
    status = (
        when(isnotnull("merged_at"), "merged")
        .when(col("state") == "closed", "closed")
        .when(col("is_draft"), "draft")
        .otherwise("open")
    )
    snapshots = staging.snapshots(raw_pull_requests, PULL_REQUESTS).filter(
        "updated_at IS NOT NULL"
    )
    return snapshots.withColumn("status", status)


def with_previous_status(statuses: DataFrame) -> DataFrame:
    """Pair each pull request status with the previous one, even if it is unchanged."""
    transitions = with_previous(
        statuses,
        "record_id",
        "updated_at",
        utc_date("updated_at"),
        "status",
        "from_status",
    )
    return transitions.selectExpr(
        "record_id",
        "updated_at AS changed_at",
        "repo_id",
        "from_status",
        "status AS to_status",
    )
