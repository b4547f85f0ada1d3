"""Compare every query that has reference SQL against DuckDB on sample, messy and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from repo_pulse.expected_sql import statements
from repo_pulse.queries import discover_queries
from tests.support import diff_results, run_reference_sql

QUERIES = discover_queries()
QUERIES_WITH_REFERENCE_SQL = sorted(QUERIES.keys() & statements().keys())
TIME_ZONE_SETTING = "spark.sql.session.timeZone"


@pytest.fixture(scope="module", params=["sample_dir", "messy_dir", "empty_dir"])
def results(request, spark):
    """Yield the data directory and a future for each selected query's result.

    Queries run concurrently, in a time zone with daylight saving and a half-hour UTC offset.
    """
    data_dir = request.getfixturevalue(request.param)
    original_zone = spark.conf.get(TIME_ZONE_SETTING)
    spark.conf.set(TIME_ZONE_SETTING, "America/St_Johns")
    pool = ThreadPoolExecutor(4)

    def run_query(name: str):
        return QUERIES[name](spark, data_dir).toArrow()

    tests = [test for test in request.session.items if test.module is request.module]
    selected_queries = dict.fromkeys(test.callspec.params["name"] for test in tests)
    yield data_dir, {name: pool.submit(run_query, name) for name in selected_queries}
    pool.shutdown(cancel_futures=True)
    spark.conf.set(TIME_ZONE_SETTING, original_zone)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(results, name):
    data_dir, futures = results
    actual = futures[name].result()
    if name in (
        "load_commits",
        "load_pull_requests",
        "load_issues",
        "load_pull_request_details",
    ):
        appended = actual.filter(actual["loaded_at"].is_valid())
        assert len(appended["batch_id"].unique().drop_null()) == min(1, len(appended))
        assert actual["batch_id"].is_valid() == actual["loaded_at"].is_valid()
        actual = actual.drop_columns("batch_id")
    assert not diff_results(actual, run_reference_sql(name, data_dir))
