"""Small cases whose results were worked out by hand. The clock stands at 2026-03-15 12:00."""

from __future__ import annotations

from datetime import date
from itertools import count

from repo_pulse.analytics import queries as analytics
from repo_pulse.ingest import queries as ingest
from repo_pulse.models import queries as models
from repo_pulse.plans import queries as plans
from repo_pulse.quality import queries as quality
from tests.builders import (
    at,
    commit,
    item,
    page,
    repository,
    row,
    format_timestamp,
    user,
)
from tests.support import tuples

JANUARY, FEBRUARY, MARCH, APRIL = (at(f"2025-0{month}-01") for month in (1, 2, 3, 4))
BOT = user(9, "builder", "Bot")
# Synthetic JSON payload, intentionally truncated.
MALFORMED_PAYLOAD = '{"id": 1, "sta'
_numbers = count(100)


def merge(merged_at: str, author_id: int = 1, repo: int = 1, **fields) -> dict:
    """Build a raw row for a merged pull request created at the start of its merge month."""
    fields = {"created_at": f"{merged_at[:7]}-01", "merged_at": merged_at, **fields}
    return row(
        item(fields.pop("id", next(_numbers)), user(author_id), **fields), repo=repo
    )


def test_resumed_load_reappends_only_items_without_timestamps(spark, data):
    pages = [
        page("commits", [commit("a"), {"sha": "undated"}]),
        page("issues", [item(1)] * 2),
    ]
    load_counts_df = ingest.load_resume_after_stop(spark, data(api_pages=pages))
    assert tuples(load_counts_df.filter("entity != 'pull_requests'")) == [
        (1, "commits", 2, 2, 2),
        (1, "issues", 0, 0, 0),
        (2, "commits", 1, 3, 2),
        (2, "issues", 2, 2, 1),
        (3, "commits", 1, 4, 2),
        (3, "issues", 0, 2, 1),
    ]


def test_daily_load_ingests_only_records_newer_than_watermark(spark, data):
    later_items = [
        item(1),
        item(1, updated_at="2025-02-01"),
        item(2, updated_at="2024-12-31"),
    ]
    pages = [page("issues", [item(1)]), page("issues", later_items, "2026-03-13")]
    assert tuples(
        ingest.load_daily_runs(spark, data(api_pages=pages)).filter("total_rows > 0")
    ) == [
        (date(2026, 3, 11), "issues", 1, 1, 1, format_timestamp("2025-01-01")),
        (date(2026, 3, 13), "issues", 1, 2, 1, format_timestamp("2025-02-01")),
    ]


def test_reports_missed_records_at_or_before_watermark(spark, data):
    existing_rows = [row(item(1)), row(item(2, updated_at="2025-03-01"))]
    dates = {
        1: "2025-02-01",
        2: "2025-03-01",
        3: "2025-03-01",
        4: "2025-04-01",
        5: "2022-01-01",
    }
    api_page = page(
        "issues", [item(number, updated_at=day) for number, day in dates.items()]
    )
    missed_df = ingest.load_missed_records(
        spark, data(raw_issues=existing_rows, api_pages=[api_page])
    )
    assert tuples(missed_df) == [
        (
            "issues",
            1,
            "1",
            format_timestamp("2025-02-01"),
            format_timestamp("2025-03-01"),
            "outdated",
        ),
        (
            "issues",
            1,
            "3",
            format_timestamp("2025-03-01"),
            format_timestamp("2025-03-01"),
            "absent",
        ),
    ]


def test_batch_audit_counts_duplicate_new_and_malformed_records(spark, data):
    second_batch = [row(item(1), "2025-07-01")] * 2 + [
        row(MALFORMED_PAYLOAD, "2025-07-01", repo=2, record=2)
    ]
    audit_df = ingest.load_batch_audit(
        spark, data(raw_issues=[row(item(1)), *second_batch])
    )
    assert [record[2:] for record in tuples(audit_df) if record[2] != "commits"] == [
        ("issues", 1, 1, 1, 1, 0),
        ("pull_requests", 0, 0, 0, 0, 0),
        ("issues", 3, 2, 2, 1, 1),
        ("pull_requests", 0, 0, 0, 0, 0),
    ]


def test_login_history_treats_case_change_as_rename(spark, data):
    issues = [row(item(1, user(1, "ada")), "2025-01-01"), row(item(2, user(2)))]
    issues += [row(item(1, user(1, "Ada")), "2025-03-01")]
    commits = [row(commit("1", author=user(1, "ada")), "2025-02-01")]
    logins_df = models.contributor_login_history(
        spark, data(raw_issues=issues, raw_commits=commits)
    )
    assert tuples(logins_df) == [
        ("1", "Ada", MARCH, MARCH, 1, True),
        ("1", "ada", JANUARY, FEBRUARY, 2, False),
    ]


def test_dim_repositories_counts_latest_records_and_ignores_future_timestamps(
    spark, data
):
    data_dir = data(
        repositories=[repository(2)],
        raw_commits=[row(commit("a", "2030-01-01", BOT))],
        raw_pull_requests=[row(item(1))],
        raw_issues=[
            row(item(1), "2025-05-01", repo=2),
            row(item(1, user(5), state="closed")),
        ],
    )
    assert tuples(models.dim_repositories(spark, data_dir)) == [
        (1, None, None, None, 1, 1, 1, 1, 0, 2, JANUARY),
        (2, "acme/tool2", "Go", False, 0, 0, 0, 0, 0, 0, None),
    ]


def test_hours_are_truncated_before_averaging_and_delta_spans_missing_months(
    spark, data
):
    merges = [
        merge("2025-01-01 01:59"),
        merge("2025-01-01 02:59"),
        merge("2025-03-01 05:00"),
    ]
    merges += [merge("2025-02-01", draft=True), merge("2025-04-01 07:00", repo=2)]
    assert tuples(
        models.repo_pull_requests_monthly(spark, data(raw_pull_requests=merges))
    ) == [
        (1, JANUARY, 2, 1.5, None),
        (1, MARCH, 1, 5.0, 3.5),
        (2, APRIL, 1, 7.0, None),
    ]


def test_mid_month_start_date_drops_partial_month_but_keeps_partial_quarter(
    spark, data
):
    merges = [
        merge("2024-02-14"),
        merge("2024-02-16"),
        merge("2024-03-02"),
        merge("2025-10-03"),
    ]
    issues = [row(item(1, created_at="2024-02-20", closed_at="2024-03-01"))]
    kpis_df = plans.kpis_from_start_date(
        spark, data(raw_pull_requests=merges, raw_issues=issues)
    )
    assert tuples(kpis_df) == [
        ("concentration", at("2024-01-01"), 2, 1.0, None),
        ("cycle_time", at("2024-03-01"), 1, 24.0, None),
        ("cycle_time", at("2025-10-01"), 1, 48.0, 24.0),
        ("issue_resolution", at("2024-03-01"), 0, None, None),
    ]


def test_incremental_upsert_keeps_inserts_and_replaces_records(spark, data):
    loads = [
        ("a", "2025-12-31"),
        ("b", "2026-01-01"),
        ("c", "2025-12-31"),
        ("c", "2026-01-01"),
    ]
    data_dir = data(
        raw_commits=[row(commit(sha), loaded_at) for sha, loaded_at in loads]
    )
    actions = tuples(
        plans.stg_commits_incremental(spark, data_dir), "record_id", "merge_action"
    )
    assert actions == [("a", "kept"), ("b", "inserted"), ("c", "replaced")]


def test_backfill_does_not_overwrite_newer_row_even_if_malformed(spark, data):
    rows = [
        row(MALFORMED_PAYLOAD, "2026-02-01", record=1),
        row(item(1)),
        row(item(2), "2024-06-01"),
    ]
    staged_df = plans.stg_issues_incremental(spark, data(raw_issues=rows))
    assert tuples(staged_df, "record_id", "issue_number") == [("1", None), ("2", "2")]


def test_schema_profile_distinguishes_null_from_missing_and_string_from_number(
    spark, data
):
    payloads = ['{"n": 1}', '{"n": "1"}', '{"n": null, "N": []}', MALFORMED_PAYLOAD]
    data_dir = data(raw_issues=[row(payload, record=1) for payload in payloads])
    profile_df = quality.payload_schema_profile(spark, data_dir)
    assert tuples(profile_df, "json_key", "json_type", "row_share") == [
        (None, "damaged", 0.25),
        ("N", "array", 0.25),
        *(("n", json_type, 0.25) for json_type in ("null", "number", "string")),
    ]


def test_bot_audit_reports_highest_priority_reason(spark, data):
    authors = [BOT, user(9, "ada"), user(2, "Abbott"), {"id": 3}, user(4)]
    issues = [
        row(item(number, author)) for number, author in enumerate(authors, start=1)
    ]
    assert tuples(quality.bot_flag_audit(spark, data(raw_issues=issues))) == [
        ("2", "login_only", "Abbott", 0, 0, 1, 0, 0),
        ("3", "undecided", None, 0, 0, 0, 1, 0),
        ("9", "type", "builder", 0, 0, 1, 0, 1),
    ]


def test_merged_pr_matches_commit_on_repository_and_exact_sha(spark, data):
    commits = [
        row(commit("m", parents=("x", "y"))),
        row(commit("s")),
        row(commit("o"), repo=2),
    ]
    merges = [
        merge("2025-01-02", merge_commit_sha=sha)
        for sha in ("m", "m", "s", "S", "o", None)
    ]
    data_dir = data(raw_commits=commits, raw_pull_requests=merges)
    assert tuples(quality.merged_pr_commit_check(spark, data_dir)) == [
        (1, 6, 1, 2, 2, 1, 0.5)
    ]


def test_backlog_ignores_future_close_dates_and_is_never_negative(spark, data):
    close_dates = ["2024-12-01", "2025-01-05", "2030-01-01", None]
    issues = [
        row(item(number, closed_at=day))
        for number, day in enumerate(close_dates, start=1)
    ]
    assert tuples(analytics.issue_backlog_daily(spark, data(raw_issues=issues))) == [
        (1, date(2025, 1, 1), 4, 1, 3),
        (1, date(2025, 1, 5), 0, 1, 2),
    ]


def test_age_bucket_boundaries_use_whole_days(spark, data):
    issues = [
        item(1, created_at="2026-03-08 12:00:01", updated_at="2025-12-15 12:00:01"),
        item(2, created_at="2026-03-08 12:00:00", updated_at="2025-12-15 12:00:00"),
        item(3, created_at=None, updated_at=None),
        item(4, state="closed"),
    ]
    assert tuples(
        analytics.open_work_aging(spark, data(raw_issues=list(map(row, issues))))
    ) == [
        (1, "issues", "month", 1, 1, 7),
        (1, "issues", "unknown", 1, 0, None),
        (1, "issues", "week", 1, 0, 6),
    ]


def test_cycle_time_spikes_break_slowest_pr_ties_by_lexicographic_id(spark, data):
    hours_by_id = {1: 1, 2: 3, 9: 20, 10: 20}
    merges = [
        merge(f"2025-01-01 {hour:02}:00", id=number)
        for number, hour in hours_by_id.items()
    ]
    spikes_df = analytics.cycle_time_spikes_monthly(
        spark, data(raw_pull_requests=merges)
    )
    assert tuples(spikes_df) == [(JANUARY, 4, 11.0, 3, 20, 20, "10", 8.0)]


def test_yearly_trends_classify_each_trend_category(spark, data):
    yearly_authors_by_trend = {
        "declining": {2024: [1, 2, 3] * 20, 2025: [1, 2, 3]},
        "revived": {2023: [1], 2025: [1]},
        "dormant": {2023: [1]},
        "new": {2025: [1]},
        "narrowing": {2024: [1, 1, 2], 2025: [1, 1]},
        "widening": {2024: [1], 2025: [1, 2]},
        "steady": {2024: [1, 1, 1], 2025: [1, 1]},
    }
    merges = [
        merge(f"{year}-06-01", author_id, repo)
        for repo, authors_by_year in enumerate(yearly_authors_by_trend.values())
        for year, author_ids in authors_by_year.items()
        for author_id in author_ids
    ]
    trends_df = analytics.repo_yearly_trends(spark, data(raw_pull_requests=merges))
    assert tuples(trends_df, "repo_id", "trend") == list(
        enumerate(yearly_authors_by_trend)
    )


def test_commit_activity_counts_each_commit_once_in_one_category(spark, data):
    human_commits = [
        commit("a", author=user(1), parents=("x", "y")),
        commit("b", author=user(1)),
    ] * 2
    data_dir = data(
        raw_commits=list(
            map(row, [*human_commits, commit("c", author=BOT), commit("d")])
        )
    )
    activity_df = analytics.commit_activity_monthly(spark, data_dir)
    assert tuples(activity_df) == [(1, JANUARY, 4, 1, 2, 1, 1, 1, 0.25)]


def test_cohort_retention_allows_gaps_and_excludes_preexisting_contributors(
    spark, data
):
    contributions = [
        (1, "2025-04"),
        (1, "2025-10"),
        (2, "2025-06"),
        (3, "2022-01"),
        (3, "2025-04"),
    ]
    commits = [
        row(commit(f"{author_id}{month}", f"{month}-01", user(author_id)))
        for author_id, month in contributions
    ]
    cohorts_df = analytics.contributor_cohort_retention(
        spark, data(raw_commits=commits)
    )
    assert tuples(cohorts_df) == [
        (APRIL, 0, 2, 2, 1.0),
        (APRIL, 1, 2, 0, 0.0),
        (APRIL, 2, 2, 1, 0.5),
    ]


def test_core_contributors_stop_at_80_percent_and_break_ties_by_lexicographic_id(
    spark, data
):
    merges = [merge("2025-01-02", author_id) for author_id in (1, 1, 1, 10, 2)]
    merges += [merge("2025-04-02", author_id) for author_id in (10, 2)]
    assert tuples(
        analytics.core_contributors_quarterly(spark, data(raw_pull_requests=merges))
    ) == [
        (1, JANUARY, "1", 1, 3, 0.6, False),
        (1, JANUARY, "10", 2, 1, 0.8, False),
        (1, APRIL, "10", 1, 1, 0.5, True),
        (1, APRIL, "2", 2, 1, 1.0, False),
    ]


def test_size_buckets_require_both_additions_and_deletions(spark, data):
    merges = [merge(f"2025-01-01 0{number}:00", id=number) for number in (1, 2, 3, 4)]
    deletions = {1: 4, 2: 5, 3: None}
    details = [
        row({"id": n, "additions": 5, "deletions": lines})
        for n, lines in deletions.items()
    ]
    data_dir = data(raw_pull_requests=merges, raw_pull_request_details=details)
    assert tuples(analytics.cycle_time_by_size(spark, data_dir)) == [
        (JANUARY, "s", 1, 0.25, 2.0),
        (JANUARY, "unknown", 2, 0.5, 3.5),
        (JANUARY, "xs", 1, 0.25, 1.0),
    ]


def test_author_is_classified_as_of_issue_creation(spark, data):
    issues = [item(n, user(n)) for n in (2, 3)] + [
        item(9, BOT),
        {**item(1), "user": None},
    ]
    issues += [item(5, closed_at="2025-01-02")]
    commits = [
        row(commit("a", author=user(1))),
        row(commit("b", "2025-01-02", user(2))),
    ]
    data_dir = data(raw_issues=list(map(row, issues)), raw_commits=commits)
    assert tuples(analytics.issues_by_author_kind(spark, data_dir)) == [
        (JANUARY, "bot", 1, 1, 0, None),
        (JANUARY, "contributor", 1, 1, 1, 24.0),
        (JANUARY, "later_contributor", 1, 1, 0, None),
        (JANUARY, "reporter_only", 1, 1, 0, None),
        (JANUARY, "unknown", 1, 0, 0, None),
    ]


def test_issue_counts_once_per_normalized_label(spark, data):
    labels = [{"name": name} for name in (" Bug", "BUG", "Über", None)]
    issues = [
        item(1, labels=labels, closed_at="2025-01-03"),
        item(2, labels=labels[:1]),
        item(3),
    ]
    monthly_df = analytics.issues_by_label_monthly(
        spark, data(raw_issues=list(map(row, issues)))
    )
    assert tuples(monthly_df) == [
        (None, JANUARY, 1, 0, 0.0, None),
        ("bug", JANUARY, 2, 1, 0.5, 48.0),
        ("über", JANUARY, 1, 1, 1.0, 48.0),
    ]


def test_rollup_distinguishes_null_owner_from_totals(spark, data):
    merges = [merge("2025-04-01 02:00"), merge("2025-04-01 04:00", repo=2)]
    data_dir = data(raw_pull_requests=merges, repositories=[repository(1)])
    assert tuples(analytics.merged_prs_rollup(spark, data_dir)) == [
        ("owner_quarter", None, APRIL, 1, 1, 1, 4.0),
        ("owner_quarter", "acme", APRIL, 1, 1, 1, 2.0),
        ("owner_year", None, JANUARY, 1, 1, 1, 4.0),
        ("owner_year", "acme", JANUARY, 1, 1, 1, 2.0),
        ("quarter", None, APRIL, 2, 1, 2, 3.0),
        ("total", None, None, 2, 1, 2, 3.0),
        ("year", None, JANUARY, 2, 1, 2, 3.0),
    ]


def test_calendar_fills_missing_months_and_delta_is_null_across_gaps(spark, data):
    issues = [item(1), item(2, created_at="2025-02-01", closed_at="2025-02-02")]
    issues = [
        *map(row, issues),
        row(item(3, created_at="2025-04-01")),
        row(item(4), repo=2),
    ]
    data_dir = data(raw_issues=issues, repositories=[repository(1)])
    months = tuples(analytics.repo_monthly_calendar(spark, data_dir))
    assert len(months) == 38
    assert months[24:28] == [
        (1, JANUARY, 1, 0, 0, 0.0, None),
        (1, FEBRUARY, 1, 1, 0, 1.0, 1.0),
        (1, MARCH, 0, 0, 0, None, None),
        (1, APRIL, 1, 0, 0, 0.0, None),
    ]
