"""Staging models: one typed row per record, taken from its latest snapshot.

IDs and issue or pull request numbers stay strings because they are identifiers, not quantities.
``models.catalog`` declares which columns the staged tables publish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from repo_pulse.entities import (
    COMMITS,
    ISSUES,
    PULL_REQUEST_DETAILS,
    PULL_REQUESTS,
    Entity,
)
from repo_pulse.functions.accounts import IS_BOT, build_author_fields
from repo_pulse.functions.payload import (
    Field,
    array_length,
    count,
    json_text,
    text,
    time,
)
from repo_pulse.operators.frames import union_all
from repo_pulse.operators.snapshots import get_latest_snapshots, parse_snapshots

FIELDS = {
    COMMITS: {
        "commit_sha": text("sha"),
        "authored_at": time("commit.author.date"),
        "parent_count": array_length("parents"),
        **build_author_fields(COMMITS.account_path),
    },
    PULL_REQUESTS: {
        "pr_number": text("number"),
        "state": text("state"),
        "draft": text("draft"),
        "created_at": time("created_at"),
        "updated_at": time("updated_at"),
        "closed_at": time("closed_at"),
        "merged_at": time("merged_at"),
        "merge_commit_sha": text("merge_commit_sha"),
        "commit_count": count("commits"),
        **build_author_fields(PULL_REQUESTS.account_path),
    },
    ISSUES: {
        "issue_number": text("number"),
        "title": text("title"),
        "state": text("state"),
        "created_at": time("created_at"),
        "updated_at": time("updated_at"),
        "closed_at": time("closed_at"),
        "comment_count": count("comments"),
        "labels": json_text("labels"),
        **build_author_fields(ISSUES.account_path),
    },
    PULL_REQUEST_DETAILS: {
        "additions": count("additions"),
        "deletions": count("deletions"),
        "changed_files": count("changed_files"),
        "commit_count": count("commits"),
    },
}

FLAGS = {
    COMMITS: (f"{IS_BOT} AS is_bot", "parent_count > 1 AS is_merge_commit"),
    PULL_REQUESTS: (f"{IS_BOT} AS is_bot", "draft = 'true' AS is_draft"),
    ISSUES: (f"{IS_BOT} AS is_bot",),
    PULL_REQUEST_DETAILS: (),
}


def snapshots(raw: DataFrame, entity: Entity, **extra: Field) -> DataFrame:
    """Parse every raw row of an entity into typed columns, plus any ``extra`` payload fields."""
    return parse_snapshots(raw, {**FIELDS[entity], **extra}).selectExpr(
        "*", *FLAGS[entity]
    )


def stage(raw: DataFrame, entity: Entity, **extra: Field) -> DataFrame:
    """Return the latest snapshot of each record, even if its payload is malformed."""
    return get_latest_snapshots(snapshots(raw, entity, **extra))


def refresh_staged(
    staged_df: DataFrame, raw_updates: DataFrame, entity: Entity
) -> DataFrame:
    """Return the published table ``staged_df`` with ``raw_updates`` upserted into it.

    ``raw_updates`` holds all raw rows from a given load time onward. Published rows have no load
    time, so every snapshot in ``raw_updates`` takes precedence over them.
    """
    return get_latest_snapshots(
        union_all([snapshots(raw_updates, entity), staged_df]),
        columns=staged_df.columns,
    )


def stage_fields(raw: DataFrame, entity: Entity, *field_names: str) -> DataFrame:
    """Stage only the given fields, without flags. The parser skips all other fields."""
    return get_latest_snapshots(
        parse_snapshots(raw, {name: FIELDS[entity][name] for name in field_names})
    )
