"""Unit tests for the models, using small datasets with hand-computed results."""

from __future__ import annotations

from datetime import date

import pytest

from repo_pulse.models import queries
from repo_pulse.models.catalog import MODELS, RELATIONS, with_upstream
from repo_pulse.models.glossary import COLUMN_DESCRIPTIONS
from repo_pulse.settings import PINNED_SETTINGS, Settings
from tests.builders import at, commit, item, row, user
from tests.support import tuples


def test_staging_deduplicates_by_load_time_then_update_time_then_payload(spark, data):
    raw_rows = [
        row(item(1, title="newer state", updated_at="2025-05-01"), "2025-06-01"),
        row(item(1, title="later load", updated_at="2025-04-01"), "2025-06-08"),
        row(item(2, title="z earlier update", updated_at="2025-04-01")),
        row(item(2, title="later update", updated_at="2025-05-01")),
        row(item(2, title="zz no update", updated_at=None)),
        row(item(3, title="a")),
        row(item(3, title="b")),
        row(item(4, title="whole"), "2025-06-01"),
        # Synthetic payload, intentionally truncated.
        row('{"id": 4, "title": "cu', "2025-06-08", record=4),
    ]
    staged_df = queries.stg_issues(spark, data(raw_issues=raw_rows + raw_rows))
    expected = [("1", "later load"), ("2", "later update"), ("3", "b"), ("4", None)]
    assert tuples(staged_df, "record_id", "title") == expected


def test_monthly_issues_exclude_empty_months_and_months_before_start_date(spark, data):
    issues = [
        item(1, created_at="2022-12-10", closed_at="2022-12-20"),
        item(2, created_at="2023-01-05", closed_at="2023-01-06"),
        item(3, created_at="2023-01-07", closed_at="2023-04-01"),
        item(4, user(9, kind="Bot"), created_at="2023-04-02", closed_at="2023-05-01"),
        item(5, created_at="2026-03-01"),
    ]
    assert tuples(
        queries.fact_issues_monthly(spark, data(raw_issues=list(map(row, issues))))
    ) == [
        (at("2023-01-01"), 2, 1, 0.5, None),
        (at("2023-04-01"), 1, 1, 1.0, 0.5),
        (at("2023-05-01"), 0, 1, None, None),
    ]


def test_cycle_time_averages_whole_hours_of_eligible_pull_requests(spark, data):
    pull_requests = [
        item(1, merged_at="2025-01-01 00:59"),
        item(2, merged_at="2025-01-01 03:59"),
        item(3, merged_at="2025-01-09", draft=True),
        item(4, merged_at="2025-01-09", draft=None),
        item(5, user(2, "abbott"), merged_at="2025-01-09"),
        item(6, merged_at="2025-01-09", user=None),
        item(7, created_at="2025-03-01", merged_at="2025-03-01 10:00"),
        item(8),
    ]
    data_dir = data(raw_pull_requests=list(map(row, pull_requests)))
    assert tuples(queries.fact_pull_requests_monthly(spark, data_dir)) == [
        (at("2025-01-01"), 2, 1.5, None),
        (at("2025-03-01"), 1, 10.0, 8.5),
    ]


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        (PINNED_SETTINGS, (10, 4, 2)),
        (Settings(PINNED_SETTINGS.now, concentration_pct=81), (10, 4, 3)),
        (Settings(PINNED_SETTINGS.now, start_date=date(2025, 2, 9)), (2, 2, 2)),
    ],
)
def test_concentration_counts_minimum_authors_to_reach_threshold(
    spark, data, settings, expected
):
    authors = [1, 1, 1, 1, 2, 2, 2, 2, 3, 4]
    raw_rows = [
        row(item(n, user(a), merged_at=f"2025-02-{n:02}"))
        for n, a in enumerate(authors, 1)
    ]
    incomplete_quarter_row = row(item(99, merged_at="2026-01-01"))
    data_dir = data(raw_pull_requests=[*raw_rows, incomplete_quarter_row])
    mart_df = queries.mart_contributor_concentration(spark, data_dir, settings)
    assert tuples(mart_df) == [(at("2025-01-01"), *expected)]


def test_contributor_uses_latest_login_and_is_bot_if_ever_flagged(spark, data):
    data_dir = data(
        raw_commits=[
            row(commit("a", "2024-01-01", user(1, "old-name"))),
            row(commit("b", "2025-12-14 23:59:59", user(2, "builder"))),
            row(commit("c", "2024-01-01", user(2, "builder", "Bot"))),
            row(commit("d", "2026-01-01", None)),
        ],
        raw_pull_requests=[row(item(1, user(1, "new-name"), created_at="2025-12-15"))],
        raw_issues=[row(item(1, user(3)))],
    )
    assert tuples(queries.dim_contributors(spark, data_dir)) == [
        ("1", "new-name", False, at("2024-01-01"), at("2025-12-15"), True),
        ("2", "builder", True, at("2024-01-01"), at("2025-12-14 23:59:59"), False),
    ]
    users = tuples(
        queries.dim_users(spark, data_dir), "author_id", "is_code_contributor"
    )
    assert users == [("1", True), ("2", True), ("3", False)]


def test_contributor_activity_is_sorted_by_total_prs_descending(spark, sample_dir):
    contributors = queries.mart_contributor_activity(spark, sample_dir).collect()
    totals = [contributor.total_prs for contributor in contributors]
    assert len(set(totals)) > 1
    assert totals == sorted(totals, reverse=True)


def test_state_history_adds_version_when_issue_reopens(spark, data):
    raw_rows = [
        row(item(1), "2025-01-06"),
        row(item(1, title="edited"), "2025-01-13"),
        row(item(1, state="closed", closed_at="2025-01-15"), "2025-01-20"),
        row(item(1), "2025-01-27"),
    ]
    history_df = queries.issue_state_history(spark, data(raw_issues=raw_rows))
    assert tuples(history_df, "version_no", "state", "valid_from", "valid_to") == [
        (1, "open", at("2025-01-06"), at("2025-01-20")),
        (2, "closed", at("2025-01-20"), at("2025-01-27")),
        (3, "open", at("2025-01-27"), None),
    ]


def test_catalog_is_topologically_sorted_and_documents_every_column():
    names = list(MODELS)
    for model in MODELS.values():
        assert not set(model.inputs) & set(names[names.index(model.name) :])
    for relation in RELATIONS.values():
        assert set(relation.columns) <= COLUMN_DESCRIPTIONS.keys()
        assert {test.column for test in relation.tests} <= set(relation.columns)
    upstream = [model.name for model in with_upstream(["fact_issues_monthly"])]
    assert upstream == ["stg_issues", "int_issues", "fact_issues_monthly"]
