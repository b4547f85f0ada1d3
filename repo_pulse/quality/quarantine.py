"""Validate the latest snapshots and identify records whose values cannot be parsed."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from repo_pulse.entities import COMMITS, ISSUES, PULL_REQUESTS, Entity
from repo_pulse.functions.payload import text
from repo_pulse.models import staging
from repo_pulse.models.catalog import STAGING_MODELS
from repo_pulse.operators.snapshots import get_latest_snapshots


class UnreadablePayloads(ValueError):
    """Raised in a strict build when any record's latest snapshot fails validation."""


class ValidationRules(NamedTuple):
    """An entity's staging rules: a required key, and timestamps and counts that must parse."""

    key: str
    times: tuple[str, ...]
    counts: tuple[str, ...] = ()


VALIDATION_RULES = {
    COMMITS: ValidationRules("commit_sha", ("authored_at",)),
    PULL_REQUESTS: ValidationRules(
        "pr_number",
        ("created_at", "updated_at", "closed_at", "merged_at"),
        ("commit_count",),
    ),
    ISSUES: ValidationRules(
        "issue_number", ("created_at", "updated_at", "closed_at"), ("comment_count",)
    ),
}


def stage_with_validation(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Stage rows with validation errors in ``problems`` and the full ``payload`` if invalid."""
    key_column, timestamp_columns, count_columns = VALIDATION_RULES[entity]
    json_paths = {name: field.path for name, field in staging.FIELDS[entity].items()}
    error_codes = dict.fromkeys(timestamp_columns, "bad_time") | dict.fromkeys(
        count_columns, "bad_count"
    )
    error_exprs = [
        _problem_sql("is_damaged", "data", "damaged"),
        _problem_sql(
            f"NOT is_damaged AND {key_column} IS NULL",
            json_paths[key_column],
            "missing_key",
        ),
    ]
    for name, error_code in error_codes.items():
        cast_failed_sql = f"{name} IS NULL AND {name}_text IS NOT NULL"
        error_exprs.append(
            _problem_sql(cast_failed_sql, json_paths[name], error_code, f"{name}_text")
        )
    snapshots_df = (
        staging.snapshots(
            raw_df,
            entity,
            **{f"{name}_text": text(json_paths[name]) for name in error_codes},
        )
        .withColumn("problems", expr(f"array_compact(array({', '.join(error_exprs)}))"))
        .withColumn("payload", expr("if(size(problems) > 0, data, NULL)"))
    )
    columns = [*STAGING_MODELS[entity].columns, "loaded_at", "problems", "payload"]
    return get_latest_snapshots(snapshots_df, columns=columns)


def filter_valid(validated_df: DataFrame) -> DataFrame:
    """Return the rows from ``stage_with_validation`` that have no validation errors."""
    return validated_df.filter("size(problems) = 0")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return invalid ``stage_with_validation`` rows with the data needed to fix and reload them."""
    rejected_df = validated_df.filter("size(problems) > 0")
    return rejected_df.selectExpr(
        "record_id", "repo_id", "loaded_at", "problems", "payload AS data"
    )


def _problem_sql(
    condition: str, json_path: str, error_code: str, value_sql: str = "string(NULL)"
) -> str:
    error_struct = f"struct('{json_path}' AS field_path, '{error_code}' AS reason, {value_sql} AS raw_value)"
    return f"if({condition}, {error_struct}, NULL)"
