"""Tests for the daily release, pull request detail loads and warehouse inspection queries."""

from __future__ import annotations

import json

import pytest

from repo_pulse.cli import main
from repo_pulse.entities import ISSUES
from repo_pulse.ingest.queries import load_pull_request_details
from repo_pulse.models import staging
from repo_pulse.plans import reports
from repo_pulse.plans.build import BuildFailed
from repo_pulse.plans.queries import daily_release, warehouse_catalog
from repo_pulse.plans.warehouse import Warehouse
from repo_pulse.quality.queries import odd_fact_trace, source_freshness
from repo_pulse.settings import utc
from tests.builders import (
    at,
    commit,
    item,
    page,
    repository,
    response,
    row,
    user,
    write_input_tables,
)
from tests.support import diff_results, get_file_mtimes, tuples


@pytest.fixture(scope="module")
def released(spark, tmp_path_factory):
    """Run a release with stale commits and a new issue that duplicates an existing number."""
    data_dir = write_input_tables(
        tmp_path_factory.mktemp("data"),
        raw_commits=[row(commit("a", author=user(1)))] * 2,
        raw_pull_requests=[row(item(1))],
        raw_issues=[row(item(1))],
        api_pages=[
            page(
                "pull_requests",
                [item(2, updated_at="2025-02-01", merged_at="2025-02-01")],
            ),
            page("issues", [{**item(2, updated_at="2025-02-01"), "number": 1}]),
        ],
    )
    target = str(tmp_path_factory.mktemp("warehouse"))
    with pytest.raises(BuildFailed, match="raw_commits, stg_issues") as exc_info:
        daily_release(
            spark, data_dir, target=target, loaded_at=utc(2026, 3, 1), strict=True
        )
    return data_dir, target, exc_info.value.report


def test_release_skips_only_models_downstream_of_a_failure(spark, released):
    _, target, report = released
    assert tuples(report) == [
        ("dim_contributors", None, "skipped", None, 1, 1),
        ("fact_issues", None, "skipped", None, 1, 1),
        ("fact_issues_monthly", None, "skipped", None, 1, 1),
        ("fact_pull_requests", None, "passed", 0, 1, 2),
        ("fact_pull_requests_monthly", None, "passed", 0, 0, 1),
        ("mart_contributor_activity", None, "skipped", None, 0, 0),
        ("mart_contributor_concentration", None, "passed", 0, 0, 1),
        ("raw_commits", "error", "failed", 0, 2, 2),
        ("raw_issues", "warn", "passed", 0, 1, 2),
        ("raw_pull_requests", "warn", "passed", 0, 1, 2),
        ("stg_commits", None, "skipped", None, 1, 1),
        ("stg_issues", None, "failed", 1, 1, 2),
        ("stg_pull_requests", None, "passed", 0, 1, 2),
    ]
    facts = ("fact_issues", "fact_pull_requests")
    assert all(map(Warehouse.at(spark, target).is_partitioned, facts))


def test_first_release_stages_and_counts_existing_rows_once(
    spark, data, folder, monkeypatch
):
    def make_api_item(number):
        return item(number, title="listed", updated_at="2025-02-01")

    raw_rows = [row(item(number, title="stored")) for number in (1, 2, 2)]
    # The truncated payload is synthetic test data.
    raw_rows += [row('{"id": 3', record=3), row(item(4, title="ahead"), "2030-01-01")]
    raw_rows += [row(item(5, title="same instant"), "2026-03-15 12:00")]
    data_dir = data(
        raw_issues=raw_rows,
        raw_commits=[{**row(commit("a"), "2026-03-14"), "record_id": None}] * 2,
        api_pages=[page("issues", list(map(make_api_item, (1, 4, 5, 6, 6))))],
    )
    original_snapshots = staging.snapshots
    parsed_ids = []
    original_row_counts = reports.row_counts
    counted_relations = []

    def spy_snapshots(raw, entity):
        parsed_ids.extend(
            tuples(raw.filter("batch_id = 'run of 2025-06-01'"), "record_id")
        )
        return original_snapshots(raw, entity)

    def spy_row_counts(warehouse, relations, name):
        counted_relations.extend(
            relation.name for relation in relations if relation.layer != "raw"
        )
        return original_row_counts(warehouse, relations, name)

    with monkeypatch.context() as patch:
        patch.setattr(staging, "snapshots", spy_snapshots)
        patch.setattr(reports, "row_counts", spy_row_counts)
        report = daily_release(spark, data_dir, target=folder.path)

    warehouse = Warehouse(folder)
    staged_df = warehouse.table("stg_issues")
    titles = {
        "1": "listed",
        "2": "stored",
        "3": None,
        "4": "ahead",
        "5": "listed",
        "6": "listed",
    }
    assert tuples(staged_df, "record_id", "title") == list(titles.items())
    rebuilt_df = staging.stage(warehouse.sources().read(ISSUES), ISSUES)
    assert not diff_results(staged_df, rebuilt_df.select(*staged_df.columns))
    assert {"passed", "failed", "skipped"} == {
        status for (status,) in tuples(report, "status")
    }
    for name, rows_after in tuples(report, "relation_name", "rows_after"):
        assert rows_after == warehouse.table(name).count(), name
    assert parsed_ids == [("1",), ("2",), ("2",), ("3",)]
    assert len(counted_relations) == len(set(counted_relations))


def test_view_reports_row_count_of_underlying_table(spark, released):
    results = Warehouse.at(spark, released[1]).audit_table("run_results").read()
    assert tuples(results.filter("startswith(relation_name, 'int_')")) == [
        ("int_issues", "skipped", None, None),
        ("int_pull_requests", "passed", 0, 2),
    ]


def test_rows_with_null_repo_id_affect_only_table_level_freshness(spark, data):
    data_dir = data(
        raw_issues=[row(item(1), "2026-03-01"), row(item(2), "2026-03-14", repo=None)],
        repositories=[repository(1), repository(1), {**repository(2), "repo_id": None}],
    )
    freshness_df = source_freshness(spark, data_dir)
    assert tuples(freshness_df.filter("entity = 'issues'"), "repo_id", "status") == [
        (None, "empty"),
        (None, "pass"),
        (1, "warn"),
        (1, "warn"),
    ]
    assert (
        tuples(freshness_df.filter("entity = 'commits'"), "status") == [("empty",)] * 4
    )


def test_catalog_documents_existing_warehouse_without_modifying_it(spark, released):
    data_dir, target, _ = released
    mtimes_before = get_file_mtimes(target)
    rows = warehouse_catalog(spark, data_dir, warehouse=target).collect()
    assert get_file_mtimes(target) == mtimes_before
    entries = {row[:2]: (*row[2:4], *row[6:]) for row in rows}
    assert len(entries) == len(rows)
    assert len({relation for relation, _ in entries}) == 13
    assert sum(row.tested_not_null + row.tested_unique for row in rows) == 35
    assert all(value not in (None, "") for row in rows for value in row)
    assert ("fact_issues", "partition_day") not in entries
    sources = "raw_commits,raw_pull_requests"
    assert entries["raw_commits", "data"] == (
        "raw",
        "string",
        True,
        False,
        "raw_commits",
        2,
        0,
    )
    assert entries["dim_contributors", "author_id"] == (
        "marts",
        "string",
        True,
        True,
        sources,
        1,
        0,
    )
    assert entries["fact_pull_requests", "merged_at"][1::5] == ("timestamp", 1)
    author_columns = (
        row for row in rows if (row.layer, row.column_name) == ("staging", "author_id")
    )
    assert len({row.column_description for row in author_columns}) == 3


def test_catalog_includes_empty_tables(spark, released, empty_dir):
    data_dir, target, _ = released
    columns = tuples(warehouse_catalog(spark, data_dir, warehouse=target))
    assert tuples(warehouse_catalog(spark, empty_dir)) == [
        (*row[:-2], 0, 0) for row in columns
    ]


def test_trace_reads_existing_warehouse_and_accepts_custom_sql(spark, released):
    data_dir, target, _ = released
    mtimes_before = get_file_mtimes(target)
    trace_df = odd_fact_trace(spark, data_dir, warehouse=target)
    assert tuples(trace_df, "record_id", "problem", "loaded_at") == [
        ("2", "state_mismatch", at("2026-03-01"))
    ]
    unpublished_sql = """SELECT 'issues' AS entity, 'held_back' AS problem, *
        FROM raw_issues LEFT ANTI JOIN fact_issues USING (record_id)"""
    trace_df = odd_fact_trace(
        spark, data_dir, warehouse=target, statement=unpublished_sql
    )
    assert tuples(trace_df, "record_id", "problem") == [("2", "held_back")]
    assert get_file_mtimes(target) == mtimes_before


def test_trace_lists_full_history_under_first_matching_problem(spark, data):
    closed_before_created = row(
        item(1, created_at="2027-01-02", closed_at="2027-01-01"), "2025-07-01"
    )
    # The truncated payload is synthetic test data.
    issues = [
        closed_before_created,
        closed_before_created,
        row('{"id": 1', record=1),
        row(item(2, state="closed")),
    ]
    pull_requests = [
        row(item(1, state="closed")),
        row(item(2, created_at=None)),
        row(item(3, merged_at="2026-03-15 12:00:01")),
        row(item(4, merged_at="2026-03-15 12:00:00", state="closed")),
    ]
    trace_df = odd_fact_trace(
        spark, data(raw_issues=issues, raw_pull_requests=pull_requests)
    )
    assert [trace[:5] for trace in tuples(trace_df)] == [
        ("issues", "1", 1, "ends_before_start", False),
        ("issues", "1", 2, "ends_before_start", False),
        ("issues", "1", 3, "ends_before_start", True),
        ("issues", "2", 1, "state_mismatch", True),
        ("pull_requests", "2", 1, "no_start", True),
        ("pull_requests", "3", 1, "future", True),
    ]


def test_detail_load_appends_only_missing_or_newer_sizes_and_is_idempotent(
    spark, data, folder, capsys
):
    def make_detail(number: int, day: int | None, additions: int = 1) -> dict:
        return item(
            number,
            updated_at=day and f"2025-01-0{day}",
            additions=additions,
            deletions=2,
        )

    data_dir = data(
        raw_pull_requests=[
            row(item(number, updated_at="2025-01-05")) for number in range(1, 7)
        ],
        raw_pull_request_details=[
            row(make_detail(2, 2)),
            row(make_detail(3, 2)),
            row(make_detail(5, 5)),
        ],
        api_detail_responses=[
            response(10, make_detail(1, 5, additions=7), "2026-03-13"),
            response(11, make_detail(1, 5)),
            response(12, make_detail(1, 4), "2026-03-15"),
            response(20, make_detail(2, 3)),
            response(21, make_detail(2, 3, additions=4)),
            response(30, make_detail(3, 2, additions=9)),
            response(40, make_detail(4, 5), status=403),
            # The truncated response body is synthetic test data.
            response(41, json.dumps(make_detail(4, 5))[:-1]),
            response(50, make_detail(5, 6)),
            response(60, make_detail(6, None)),
        ],
    )
    result_df = load_pull_request_details(spark, data_dir, target=folder.path)
    assert tuples(result_df.drop("repo_id", "data", "loaded_at", "batch_id")) == [
        ("1", "missing", "appended", 10, "fresh", 9),
        ("2", "stale", "appended", 21, "stale", 6),
        ("3", "stale", "not_newer", 30, "stale", 3),
        ("4", "missing", "no_response", None, "missing", None),
        ("6", "missing", "appended", 60, "fresh", 3),
    ]
    assert result_df.filter("record_id = '1'").first().data == json.dumps(
        make_detail(1, 5, additions=7)
    )

    table_path = f"{folder}/raw_pull_request_details.parquet"
    mtimes_before = get_file_mtimes(table_path)
    assert main(["load-details", "--data", data_dir, "--raw", folder.path]) == 0
    assert sorted(capsys.readouterr().out.splitlines()[2:]) == [
        "| 1 | 2 | not_newer | stale |",
        "| 1 | 3 | not_newer | stale |",
        "| 1 | 4 | no_response | missing |",
    ]
    assert get_file_mtimes(table_path) == mtimes_before
