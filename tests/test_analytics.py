"""Tests for analytics queries with small, hand-checkable inputs and non-default options."""

from __future__ import annotations

from datetime import date

import pytest

from repo_pulse.analytics import queries
from repo_pulse.models.queries import repo_contributor_concentration
from repo_pulse.quality.queries import source_freshness
from repo_pulse.settings import Settings, utc
from tests.builders import at, commit, item, repository, row, user
from tests.support import tuples


def test_contributor_counts_once_per_window_and_is_new_only_on_first_activity(
    spark, data
):
    activity = [
        ("2025-01-10", 1),
        ("2025-02-10", 1),
        ("2025-01-31 23:59:59", 2),
        ("2024-06-01", 2),
    ]
    data_dir = data(
        raw_commits=[row(commit(ts, ts, user(user_id))) for ts, user_id in activity]
    )
    settings = Settings(now=utc(2025, 5, 20), start_date=date(2025, 1, 1))
    assert tuples(
        queries.active_contributors_by_window(spark, data_dir, settings, [2])
    ) == [
        (date(2025, 2, 1), 2, 2, 1),
        (date(2025, 3, 1), 2, 2, 1),
        (date(2025, 4, 1), 2, 1, 0),
        (date(2025, 5, 1), 2, 0, 0),
    ]


def test_resolution_curve_right_censors_open_issues(spark, data):
    issues = [
        item(1, created_at="2026-01-01", closed_at="2026-01-02"),
        item(2, created_at="2026-01-01", closed_at="2026-01-21"),
        item(3, created_at="2026-03-10"),
        item(4, created_at="2026-01-01"),
    ]
    curve = queries.issue_resolution_curve(
        spark, data(raw_issues=list(map(row, issues)))
    )
    assert tuples(curve) == [(2026, 1, 1, 4, 0.75), (2026, 20, 1, 2, 0.375)]


def test_closure_burst_does_not_cross_month_boundary(spark, data):
    days = ["2025-01-10", "2025-01-11", "2025-01-31", "2025-02-01", "2025-02-01"]
    issues = [row(item(n, user(n % 2), closed_at=day)) for n, day in enumerate(days, 1)]
    bursts = queries.issue_closure_bursts(spark, data(raw_issues=issues))
    assert tuples(bursts, "burst_start", "burst_closed", "closed_count") == [
        (date(2025, 1, 10), 2, 3),
        (date(2025, 2, 1), 2, 2),
    ]


def test_old_pull_request_dominates_monthly_mean_cycle_time(spark, data):
    merged_prs = [
        item(1, created_at="2025-01-01", merged_at="2025-02-01"),
        item(2, created_at="2025-02-01", merged_at="2025-02-01 06:00"),
    ]
    breakdown = queries.cycle_time_by_opening_month(
        spark, data(raw_pull_requests=[*map(row, merged_prs)])
    )
    expected = [(at("2025-01-01"), 372.0), (at("2025-02-01"), 3.0)]
    assert tuples(breakdown, "opened_month", "hours_of_mean") == expected


def test_source_freshness_uses_custom_thresholds(spark, data):
    data_dir = data(
        repositories=[repository(1), repository(2, archived=True)],
        raw_commits=[row(commit("a"), "2026-03-15 09:00:01")],
        raw_issues=[
            row(item(1), "2026-03-15 09:00"),
            row(item(2), "2026-03-15 11:00", repo=2),
        ],
    )
    report = source_freshness(spark, data_dir, warn_after_hours=1, error_after_hours=2)
    assert set(tuples(report, "repo_id", "entity", "status")) == {
        (1, "commits", "warn"),
        (1, "issues", "error"),
        (1, "pull_requests", "empty"),
        (None, "commits", "warn"),
        (None, "issues", "pass"),
        (None, "pull_requests", "empty"),
    }


@pytest.mark.parametrize(
    ("query", "options"),
    [
        (queries.active_contributors_by_window, {"window_months": [0]}),
        (repo_contributor_concentration, {"percents": []}),
        (source_freshness, {"warn_after_hours": 1000}),
    ],
)
def test_rejects_invalid_options(spark, empty_dir, query, options):
    with pytest.raises(ValueError):
        query(spark, empty_dir, **options)
