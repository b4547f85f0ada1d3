"""End-to-end CLI tests, from landed API pages to reports."""

from __future__ import annotations

import pytest

from repo_pulse.cli import main
from tests.builders import add_file, commit, item, page, row, user
from tests.support import tuples


@pytest.fixture
def run(spark, capsys):
    def run_command(*args: object) -> tuple[int, list[str]]:
        exit_code = main([str(arg) for arg in args])
        return exit_code, capsys.readouterr().out.splitlines()

    return run_command


def test_refresh_then_report(run, data, folder):
    data_dir = data(
        api_pages=[
            page("commits", [commit("a", author=user(1))]),
            page("pull_requests", [item(1, merged_at="2025-01-02")]),
            page("issues", [item(2, title="a|b\nc", closed_at="2025-01-03")]),
        ]
    )
    exit_code, report = run(
        "refresh", "--data", data_dir, "--warehouse", folder, "--now", "2025-04-02"
    )
    assert (exit_code, len(report)) == (0, 2 + 12)
    assert all("| passed |" in line for line in report[2:])

    _, summary = run("summary", "--warehouse", folder)
    assert "| cycle_time | 2025-01-01 00:00:00 | 1 |  | 24.0 |  |" in summary
    _, table = run("sql", "SELECT title, labels FROM stg_issues", "--warehouse", folder)
    assert table == ["| title | labels |", "| --- | --- |", r"| a\|b c |  |"]
    not_backdated_sql = (
        "SELECT record_id FROM raw_issues WHERE loaded_at > '2025-04-03'"
    )
    assert run("sql", not_backdated_sql, "--warehouse", folder)[1][2:] == ["| 2 |"]


def test_failed_data_test_or_stale_source_preserves_existing_marts(run, data, folder):
    data_dir = data(raw_pull_requests=[row(item(1))], raw_issues=[row(item(1))])
    path_args = ("--data", data_dir, "--raw", folder / "raw", "--warehouse", folder)
    assert run("build", *path_args)[0] == 0
    duplicate_issue = {**item(2, updated_at="2025-02-01"), "number": 1}
    add_file(data_dir, "api_pages", [page("issues", [duplicate_issue])])
    add_file(data_dir, "raw_pull_requests", [row(item(2))])
    exit_code, report = run("refresh", *path_args)
    assert exit_code == 1
    assert "| stg_issues | failed | 1 | 2 |" in report
    assert "| stg_pull_requests | skipped |  |  |" in report
    tables = (
        "raw_issues",
        "fact_issues WHERE partition_day = '2025-01-01'",
        "fact_pull_requests",
    )
    count_subqueries = ", ".join(f"(SELECT count(*) FROM {table})" for table in tables)
    assert run("sql", f"SELECT {count_subqueries}", "--warehouse", folder)[1][2:] == [
        "| 2 | 1 | 1 |"
    ]
    assert any(
        "/stg_issues/" in path for path in run("superseded", "--warehouse", folder)[1]
    )


def test_failed_data_tests_set_exit_code(run, data, folder):
    data_dir = data(api_pages=[page("issues", [{"id": 1}])])
    source_args = ("--data", data_dir, "--raw", folder / "raw")
    options = (*source_args, "--warehouse", folder, "--select", "fact_issues")
    assert run("load", *source_args)[0] == 0
    assert run("build", *options)[0] == 1
    assert run("build", *options, "--incremental", "--ungated")[0] == 0
    exit_code, report = run("test", *options)
    assert exit_code == 1
    assert "| fact_issues | issue_number | not_null | 1 | false |" in report


def test_query_applies_settings_and_writes_output(spark, run, data, folder):
    issues = [row(item(month, created_at=f"2025-0{month}-10")) for month in (1, 2, 3)]
    date_args = ("--start-date", "2025-01-15", "--now", "2025-03-20")
    path_args = ("--data", data(raw_issues=issues), "--output", folder)
    run("query", "repo_issues_monthly", *path_args, *date_args)
    assert tuples(spark.read.parquet(folder.path).selectExpr("month(month)")) == [(2,)]


def test_docs_show_lineage_and_tests(run):
    _, lines = run("docs")
    assert "## marts.dim_contributors" in lines
    assert "| commit_sha | The commit's hash. | not_null, unique |" in lines
