"""Check that sketch estimates match the exact results within their error bounds."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

import pytest

from repo_pulse.analytics import queries, sketches
from repo_pulse.settings import PINNED_SETTINGS
from tests.builders import at
from tests.support import run_reference_sql, tuples


@pytest.fixture(params=["sample_dir", "messy_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_contributors(spark, data_dir):
    authors_by_period = defaultdict(list)
    contributions = tuples(
        run_reference_sql("code_contributions", data_dir),
        "author_id",
        "is_bot",
        "active_at",
    )
    for author, is_bot, active_at in contributions:
        if (
            author
            and is_bot is False
            and active_at
            and at("2023-01-01") <= active_at < at("2026-03-01")
        ):
            authors_by_period["total", None].append(author)
            for grain, months in [("month", 1), ("quarter", 3), ("year", 12)]:
                period_start = datetime(
                    active_at.year, active_at.month - (active_at.month - 1) % months, 1
                )
                authors_by_period[grain, period_start].append(author)
    actual = tuples(queries.approx_distinct_contributors(spark, data_dir))
    assert len(actual) == len(authors_by_period)
    for grain, period, contribution_count, estimate in actual:
        exact_count = len(set(authors_by_period[grain, period]))
        assert contribution_count == len(authors_by_period[grain, period])
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_merged_sketches_do_not_double_count_contributors(spark):
    contributions_df = spark.range(600_000).selectExpr(
        "string(id div 3) AS author_id",
        "false AS is_bot",
        "make_timestamp(2025, int(1 + id % 3), 10, 0, 0, 0) AS contributed_at",
    )
    monthly_sketches_df = sketches.build_monthly_contributor_sketches(
        contributions_df, PINNED_SETTINGS
    )
    estimates = tuples(
        sketches.estimate_distinct_contributors(monthly_sketches_df),
        "contributors_estimate",
    )
    assert [estimate for (estimate,) in estimates] == pytest.approx(
        [200_000] * 6, rel=0.03
    )


def test_duration_quantiles(spark, data_dir):
    durations = defaultdict(list)
    sources = {"cycle_time": "reviewed_merges", "resolution_time": "fact_issues"}
    for metric, query_name in sources.items():
        for repo, hours in tuples(
            run_reference_sql(query_name, data_dir), "repo_id", f"{metric}_hours"
        ):
            if hours is not None:
                durations[metric, repo].append(hours)
                durations[metric, None].append(hours)
    actual = tuples(queries.approx_duration_quantiles(spark, data_dir))
    assert len(actual) == len(durations)
    for metric, repo, count, *estimates in actual:
        group = durations[metric, repo]
        assert count == len(group)
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates):
            assert estimate in group
            assert (
                sum(value <= estimate for value in group) >= (quantile - 0.01) * count
            )
            assert sum(value < estimate for value in group) <= (quantile + 0.01) * count
