"""Check that the physical plans scale to large and skewed tables."""

from __future__ import annotations

import re

import pytest

from repo_pulse.analytics import queries as analytics
from repo_pulse.entities import ENTITIES, ISSUES
from repo_pulse.ingest import queries as ingest
from repo_pulse.ingest.compaction import deduplicate_snapshots
from repo_pulse.models import kpis, staging
from repo_pulse.models import queries as models
from repo_pulse.models.catalog import RAW_TESTS
from repo_pulse.operators.frames import join_totals, bloom_prefilter
from repo_pulse.quality import queries as quality
from repo_pulse.quality.data_tests import run_tests
from repo_pulse.settings import PINNED_SETTINGS
from repo_pulse.sources.raw_store import RawStore
from repo_pulse.sources.versioned import VersionedTable
from tests.builders import item, row
from tests.support import get_physical_plan

# Read-only queries, mapped to the number of raw tables whose payloads they parse.
LAZY_QUERIES = {
    analytics.active_contributors_by_window: 2,
    analytics.approx_duration_quantiles: 2,
    analytics.contributor_cohort_retention: 2,
    analytics.core_contributors_quarterly: 1,
    analytics.cycle_time_by_size: 2,
    analytics.issue_closure_bursts: 1,
    analytics.issues_by_author_kind: 3,
    analytics.issues_by_label_monthly: 1,
    analytics.merged_prs_rollup: 1,
    analytics.repo_monthly_calendar: 2,
    ingest.high_water_marks: 3,
    models.repo_contributor_concentration: 1,
    models.repo_issues_monthly: 1,
    quality.merged_pr_commit_check: 2,
    quality.source_freshness: 0,
}


def get_executed_operators(df) -> str:
    """Execute the DataFrame and return the operator tree of its final physical plan."""
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda query: query.__name__)
def test_payloads_are_parsed_once_and_no_broadcast_is_required(
    spark, messy_dir, configure, query
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = query(spark, messy_dir)
    plan = get_executed_operators(df)
    assert not re.search("Broadcast|CartesianProduct|Python", plan)
    parse_node_ids = re.findall(
        r"^(\(\d+\)) Generate.*\n.*\nArguments: .*from_json",
        get_physical_plan(df),
        re.M,
    )
    assert (
        sum(f"Generate {node_id}" in plan for node_id in parse_node_ids)
        == LAZY_QUERIES[query]
    )


def test_bloom_prefilter_handles_million_keys_without_false_negatives_or_data_shuffle(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(2_000_000).selectExpr("id", "string(id) AS data")
    filtered_df = bloom_prefilter(df, spark.range(0, 2_000_000, 2), ["id"])
    assert filtered_df.columns == df.columns
    assert filtered_df.filter("id % 2 = 0").count() == 1_000_000
    assert filtered_df.filter("id % 2 = 1").count() < 10_000
    assert not re.search(r"Exchange\nInput.*data#", get_physical_plan(filtered_df))


def test_freshness_reads_no_payloads(spark, messy_dir):
    assert "data:string" not in get_physical_plan(
        quality.source_freshness(spark, messy_dir)
    )


def test_freshness_scans_each_raw_table_once(spark, messy_dir):
    freshness_df = quality.source_freshness(spark, messy_dir)
    assert (
        get_executed_operators(freshness_df).count("Scan parquet") == len(ENTITIES) + 1
    )


def test_staging_shuffles_one_row_per_task_for_hot_key(spark):
    raw_df = spark.range(0, 40_000, numPartitions=4).selectExpr(
        "if(id = 0, 'other', 'hot') AS record_id",
        "to_json(struct(string(id % 100) AS title)) AS data",
        "timestamp_seconds(id % 2) AS loaded_at",
        "1L AS repo_id",
    )
    assert "rowCount=5)" in get_executed_operators(staging.stage(raw_df, ISSUES))


def test_compaction_scans_once_and_shuffles_one_copy_per_task(spark, data):
    raw_store = RawStore.at(
        spark, data(raw_issues=[row(item(1)), row(item(1), "2025-07-01")] * 500)
    )
    deduplicated_df = deduplicate_snapshots(raw_store.read(ISSUES))
    plan = get_executed_operators(deduplicated_df)
    assert (plan.count("Scan parquet"), plan.count("ReusedExchange")) == (1, 1)
    assert set(re.findall(r"rowCount=([^)]+)", plan)) == {"1", "2"}


def test_raw_null_checks_are_pushed_down_to_parquet(spark, messy_dir):
    report_df = run_tests("raw", RawStore.at(spark, messy_dir).read(ISSUES), RAW_TESTS)
    assert re.search(
        r"PushedFilters: \[Or.*IsNull\(data\)", get_physical_plan(report_df)
    )


def test_monthly_issues_query_prunes_unused_payload_fields(spark, messy_dir):
    assert not re.search(
        "title|labels", get_physical_plan(models.repo_issues_monthly(spark, messy_dir))
    )


def test_join_totals_uses_skew_join_for_hot_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10kb",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10kb",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    skewed_df = spark.range(0, 90_000, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    totals_df = skewed_df.groupBy("key").count()
    assert "skew=true" in get_executed_operators(
        join_totals(skewed_df, totals_df, "key", "left")
    )


def test_upserted_row_lookup_uses_skew_join_for_hot_key(spark, folder, configure):
    table = VersionedTable(folder, ["account", "id"], buckets=2)
    skewed_df = spark.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS account", "id")
    for step in range(3):
        table.upsert(skewed_df, f"step_{step}")
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10kb",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10kb",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    keys_df = skewed_df.select("account").distinct()
    result_df = table.read(
        near=keys_df, pick=lambda df: join_totals(df, keys_df, "account", "semi")
    )
    assert "skew=true" in get_executed_operators(result_df)
    assert result_df.count() == 30_000


def test_kpi_period_filter_is_pushed_down_to_fact_table_scan(spark, messy_dir):
    plan = get_physical_plan(
        kpis.cycle_time(models.fact_pull_requests(spark, messy_dir), PINNED_SETTINGS)
    )
    assert "GreaterThanOrEqual(merged_at" in plan
    assert "record_id" not in plan
