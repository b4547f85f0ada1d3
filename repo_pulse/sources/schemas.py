"""Explicit schemas for the input tables. No job relies on schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


class SchemaMismatch(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def _build_schema(*columns: tuple[str, DataType, str]) -> StructType:
    return StructType(
        [
            StructField(name, dtype, metadata={"comment": comment})
            for name, dtype, comment in columns
        ]
    )


RAW_SCHEMA = _build_schema(
    ("record_id", StringType(), "The commit's sha, or the host's id of the record."),
    ("data", StringType(), "The whole payload as JSON text."),
    ("loaded_at", TimestampType(), "When the run that stored the row began."),
    ("batch_id", StringType(), "The UUID of that run."),
    ("repo_id", LongType(), "The repository that the record was fetched from."),
)

PAGES_SCHEMA = _build_schema(
    ("page_id", LongType(), "The id of the landed response."),
    ("listing_id", LongType(), "The paged request that it belongs to."),
    ("repo_id", LongType(), "The repository that was asked for."),
    ("entity", StringType(), "What was listed: commits, pull_requests or issues."),
    ("page_no", IntegerType(), "The page's number within the listing, from 1."),
    ("fetched_at", TimestampType(), "When the response came."),
    ("status", IntegerType(), "The HTTP status; null if the connection broke."),
    ("body", StringType(), "A JSON array of payloads, an error text or null."),
)

DETAIL_RESPONSES_SCHEMA = _build_schema(
    ("response_id", LongType(), "The id of the landed response."),
    ("repo_id", LongType(), "The repository that was asked for."),
    ("pr_number", StringType(), "The number of the pull request that was asked for."),
    ("fetched_at", TimestampType(), "When the response came."),
    ("status", IntegerType(), "The HTTP status; null if the connection broke."),
    (
        "body",
        StringType(),
        "One payload with the pull request's sizes, an error text or null.",
    ),
)

REPOSITORIES_SCHEMA = _build_schema(
    ("repo_id", LongType(), "The id of the repository."),
    ("owner_login", StringType(), "The organisation that owns it."),
    ("repo_name", StringType(), "Its name."),
    ("main_language", StringType(), "Its main programming language, if known."),
    ("created_at", TimestampType(), "When it was created."),
    ("is_archived", BooleanType(), "Whether it is closed for changes."),
)


def require_columns(
    table: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise ``SchemaMismatch`` if an expected column is missing or has a different type."""
    actual_types = {
        column.name: column.dataType.simpleString() for column in actual_schema
    }
    mismatches = [
        f"{column.name} should be {expected_type} but is {actual_types.get(column.name, 'missing')}"
        for column in expected_schema
        if actual_types.get(column.name)
        != (expected_type := column.dataType.simpleString())
    ]
    if mismatches:
        raise SchemaMismatch(f"{table}: {'; '.join(mismatches)}")
