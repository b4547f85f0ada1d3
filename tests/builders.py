"""Builders for small test input tables. All users, repositories and payloads are synthetic."""

from __future__ import annotations

import json
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from repo_pulse.settings import as_utc
from repo_pulse.sources import schemas
from tests.support import TABLES

_SCHEMAS = {
    "api_pages": schemas.PAGES_SCHEMA,
    "api_detail_responses": schemas.DETAIL_RESPONSES_SCHEMA,
    "repositories": schemas.REPOSITORIES_SCHEMA,
}
_page_ids = count(1)


def at(text: str) -> datetime:
    """Parse an ISO timestamp into the form returned by ``support.tuples``."""
    return datetime.fromisoformat(text)


def format_timestamp(text: str) -> str:
    """Format a timestamp as it appears in API responses."""
    return f"{at(text):%Y-%m-%dT%H:%M:%SZ}"


def user(number: int, login: str | None = None, kind: str = "User") -> dict:
    return {"id": number, "login": login or f"person{number}", "type": kind}


def commit(
    sha: str,
    timestamp: str = "2025-01-01",
    author: dict | None = None,
    parents: tuple = (),
) -> dict:
    signature = {"email": "someone@mail.example", "date": format_timestamp(timestamp)}
    return {
        "sha": sha,
        "commit": {"author": signature, "committer": signature},
        "author": author,
        "parents": [{"sha": parent} for parent in parents],
    }


def item(number: int, author: dict | None = None, **fields: object) -> dict:
    """Build a pull request or issue payload. Fields ending in ``_at`` take ISO timestamps."""
    fields = {"created_at": "2025-01-01", "updated_at": "2025-01-01", **fields}
    timestamps = {
        name: format_timestamp(value)
        for name, value in fields.items()
        if name.endswith("_at") and value
    }
    defaults = {"id": number, "number": number, "state": "open", "draft": False}
    return {**defaults, "user": author or user(1), **fields, **timestamps}


def row(
    payload: dict | str,
    loaded: str = "2025-06-01",
    repo: int = 1,
    record: object = None,
) -> dict:
    """Build a raw table row. String payloads require an explicit ``record`` ID."""
    return {
        "record_id": str(record or payload.get("sha") or payload["id"]),
        "data": payload if isinstance(payload, str) else json.dumps(payload),
        "loaded_at": as_utc(at(loaded)),
        "batch_id": f"run of {loaded}",
        "repo_id": repo,
    }


def page(
    entity: str, body: list | str | None, fetched: str = "2026-03-11", **overrides
) -> dict:
    defaults = {"page_id": next(_page_ids), "listing_id": 1, "repo_id": 1, "page_no": 1}
    return {
        **defaults,
        "entity": entity,
        "fetched_at": as_utc(at(fetched)),
        "status": 200,
        "body": json.dumps(body) if isinstance(body, list) else body,
        **overrides,
    }


def response(
    number: int, body: dict | str | None, fetched: str = "2026-03-11", **overrides
) -> dict:
    """Build an ingested API detail response for a single pull request."""
    return {
        "response_id": number,
        "repo_id": 1,
        "pr_number": "1",
        "fetched_at": as_utc(at(fetched)),
        "status": 200,
        "body": json.dumps(body) if isinstance(body, dict) else body,
        **overrides,
    }


def repository(number: int, owner: str = "acme", archived: bool = False) -> dict:
    return {
        "repo_id": number,
        "owner_login": owner,
        "repo_name": f"tool{number}",
        "main_language": None if number % 2 else "Go",
        "created_at": as_utc(at("2020-01-01")),
        "is_archived": archived,
    }


def add_file(data_dir: str | Path, table: str, rows: list[dict]) -> None:
    """Add one Parquet file to a table."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(exist_ok=True)
    schema = to_arrow_schema(_SCHEMAS.get(table, schemas.RAW_SCHEMA))
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / file_name)


def write_input_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables, leaving unspecified tables empty."""
    for table in TABLES:
        add_file(data_dir, table, tables.pop(table, []))
    assert not tables, f"unknown tables {list(tables)}"
    return str(data_dir)
