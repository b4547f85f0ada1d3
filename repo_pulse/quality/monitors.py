"""Source monitors for freshness, payload schema drift, missing commits and bot flags."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    schema_of_variant,
    substring_index,
    when,
)

from repo_pulse.entities import Entity
from repo_pulse.functions.accounts import HAS_BOT_LOGIN, HAS_BOT_TYPE
from repo_pulse.functions.payload import with_members
from repo_pulse.functions.periods import elapsed_hours
from repo_pulse.operators.frames import (
    union_by_entity,
    fill_missing_rows,
    explode_literals,
    union_with_source,
    union_all,
)

WARN_AFTER_HOURS, ERROR_AFTER_HOURS = 192, 720

JSON_TYPE_SQL = """CASE kind
    WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null'
    WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END"""


def freshness(
    raw_tables: Mapping[Entity, DataFrame],
    repositories_df: DataFrame,
    now: datetime,
    warn_after_hours: int = WARN_AFTER_HOURS,
    error_after_hours: int = ERROR_AFTER_HOURS,
) -> DataFrame:
    """Report each raw table's freshness per non-archived repo and overall (null ``repo_id``)."""
    if warn_after_hours > error_after_hours:
        raise ValueError("the warning limit must not lie above the error limit")
    entity_names = [entity.name for entity in raw_tables]
    max_loaded_at = F.max("last_loaded_at").alias("last_loaded_at")
    raw_df = union_by_entity(raw_tables).withColumnRenamed(
        "loaded_at", "last_loaded_at"
    )
    latest_loads_df = raw_df.groupBy("repo_id", "entity").agg(max_loaded_at)
    active_repos_df = repositories_df.filter("NOT is_archived").select(
        "repo_id", explode_literals(entity_names).alias("entity")
    )
    # Rows with a null ``repo_id`` count only toward table-level freshness. The null-safe join keeps
    # them in ``latest_loads_df``, so both aggregation levels share one scan.
    join_condition = expr(
        "live.repo_id <=> loads.repo_id AND live.entity = loads.entity"
    )
    by_repository_df = (
        active_repos_df.alias("live")
        .join(latest_loads_df.alias("loads"), join_condition, "left")
        .selectExpr(
            "live.*", "if(live.repo_id IS NULL, NULL, last_loaded_at) AS last_loaded_at"
        )
    )
    overall_df = fill_missing_rows(
        latest_loads_df.groupBy("entity").agg(max_loaded_at), [], "entity", entity_names
    )
    age_hours = elapsed_hours("last_loaded_at", now)
    status = (
        when(age_hours > error_after_hours, "error")
        .when(age_hours > warn_after_hours, "warn")
        .when(age_hours.isNotNull(), "pass")
        .otherwise("empty")
    )
    return union_all([by_repository_df, overall_df]).withColumns(
        {"age_hours": age_hours, "status": status}
    )


def profile_payload_keys(raw_tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Profile the frequency and load time range of each top-level payload key and JSON type."""
    raw_df = union_with_source(
        "table_name", {entity.table: df for entity, df in raw_tables.items()}
    )
    exploded_df = with_members(raw_df).selectExpr(
        "table_name",
        "loaded_at",
        "members IS NULL AS is_damaged",
        "posexplode_outer(members) AS (position, json_key, value)",
    )
    variant_type = substring_index(schema_of_variant("value"), "<", 1)
    json_type = f"CASE WHEN is_damaged THEN 'damaged' WHEN position >= 0 THEN {JSON_TYPE_SQL} END"
    return (
        exploded_df.withColumn("kind", variant_type)
        .groupBy("table_name", "json_key", expr(json_type).alias("json_type"))
        .agg(
            count("*").alias("row_count"),
            # Count only the first key's row, so each payload adds one to its table's total.
            expr("count_if(coalesce(position, 0) = 0) AS payloads"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .withColumn(
            "payloads", F.sum("payloads").over(Window.partitionBy("table_name"))
        )
        .filter("json_type IS NOT NULL")
        .selectExpr(
            "table_name",
            "json_key",
            "json_type",
            "row_count",
            "row_count / payloads AS row_share",
            "first_loaded_at",
            "last_loaded_at",
        )
    )


def reconcile_merges(pull_requests_df: DataFrame, commits_df: DataFrame) -> DataFrame:
    """Reconcile merged pull requests with loaded commits, counting each outcome per repository.

    Pull requests are pre-aggregated by SHA, so a duplicate or null SHA is a single row in the join.
    """
    merge_counts_df = (
        pull_requests_df.filter("is_merged")
        .groupBy("repo_id", col("merge_commit_sha").alias("sha"))
        .agg(count("*").alias("prs"))
    )
    loaded_commits_df = commits_df.selectExpr(
        "repo_id", "record_id AS sha", "is_merge_commit IS TRUE AS is_merge"
    )
    return (
        merge_counts_df.join(loaded_commits_df, ["repo_id", "sha"], "left")
        .groupBy("repo_id")
        .agg(
            expr("sum(prs) AS merged_prs"),
            expr("sum(if(sha IS NULL, prs, 0)) AS without_sha"),
            expr(
                "sum(if(sha IS NOT NULL AND is_merge IS NULL, prs, 0)) AS commit_missing"
            ),
            expr("sum(if(is_merge, prs, 0)) AS as_merge_commit"),
            expr("sum(if(NOT is_merge, prs, 0)) AS as_other_commit"),
        )
        .withColumn(
            "match_rate", expr("(as_merge_commit + as_other_commit) / merged_prs")
        )
    )


def audit_bot_flags(contributions_df: DataFrame) -> DataFrame:
    """List accounts the bot heuristic flags or cannot classify, with reasons and record counts.

    ``contributions_df`` is ``intermediate.contributions`` with the ``author_type`` column.
    """
    reason = (
        when(expr(f"bool_or({HAS_BOT_TYPE})"), "type")
        .when(expr(f"bool_or({HAS_BOT_LOGIN})"), "login_only")
        .otherwise("undecided")
    )
    return (
        contributions_df.filter("author_id IS NOT NULL")
        .groupBy("author_id")
        .agg(
            reason.alias("reason"),
            expr("min(if(is_bot IS NOT FALSE, author_login, NULL)) AS example_login"),
            expr("count_if(is_bot AND entity = 'commits') AS flagged_commits"),
            expr("count_if(is_bot AND entity = 'pull_requests') AS flagged_prs"),
            expr("count_if(is_bot AND entity = 'issues') AS flagged_issues"),
            expr("count_if(is_bot IS NULL) AS undecided_records"),
            expr("count_if(NOT is_bot) AS human_records"),
        )
        .filter(
            "flagged_commits + flagged_prs + flagged_issues + undecided_records > 0"
        )
    )
