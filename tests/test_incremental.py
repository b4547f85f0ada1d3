"""Test that incremental builds match a full rebuild despite reordering, replays and failures."""

from __future__ import annotations

from dataclasses import replace
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from repo_pulse.entities import COMMITS, ISSUES, PULL_REQUESTS
from repo_pulse.models import kpis
from repo_pulse.models.activity import Activity
from repo_pulse.models.catalog import MODELS, STAGING_MODELS, with_upstream
from repo_pulse.plans import queries
from repo_pulse.plans.build import build
from repo_pulse.plans.incremental import (
    IncrementalStage,
    get_monthly_load_windows,
    restate,
    with_incremental_staging,
)
from repo_pulse.plans.layout import with_partitioned_facts
from repo_pulse.plans.warehouse import Warehouse
from repo_pulse.settings import PINNED_SETTINGS, utc
from repo_pulse.sources.raw_store import ALL_LOADS, LoadWindow, RawStore
from repo_pulse.sources.versioned import VersionedTable
from tests.builders import add_file, at, commit, item, row, user
from tests.support import (
    diff_results,
    get_file_mtimes,
    get_physical_plan,
    run_reference_sql,
    tuples,
)

EARLY_WINDOW = LoadWindow(until=utc(2025, 7, 7, 12))
MIDDLE_WINDOW = LoadWindow(utc(2025, 7, 7, 12), utc(2026, 2))
LATE_WINDOW = LoadWindow(since=utc(2026, 2))


@pytest.mark.parametrize(
    "windows",
    [
        (LATE_WINDOW, EARLY_WINDOW, MIDDLE_WINDOW),
        (MIDDLE_WINDOW, LATE_WINDOW, MIDDLE_WINDOW, EARLY_WINDOW, LATE_WINDOW),
    ],
)
def test_result_is_independent_of_window_boundaries_order_and_replays(
    spark, messy_dir, folder, windows
):
    store = RawStore.at(spark, messy_dir)
    stage = IncrementalStage(folder, PULL_REQUESTS)
    stage.catch_up(store, windows)
    assert not diff_results(
        stage.read(), run_reference_sql("stg_pull_requests_incremental", messy_dir)
    )


def test_interrupted_job_resumes_from_failed_increment(
    spark, messy_dir, folder, monkeypatch
):
    store = RawStore.at(spark, messy_dir)
    stage = IncrementalStage(folder, PULL_REQUESTS)
    stage.catch_up(store, [LoadWindow(until=utc(2026))])
    first_version = stage.table.version()
    january_window = get_monthly_load_windows(store, PULL_REQUESTS, utc(2026))[0]
    failing_column = expr("if(repo_id = 2, raise_error('lost'), data)")
    original_read = store.read
    monkeypatch.setattr(
        store,
        "read",
        lambda *args: original_read(*args).withColumn("data", failing_column),
    )
    with pytest.raises(Exception, match="lost"):
        stage.catch_up(store, [january_window])
    assert stage.table.version() == first_version

    resumed_df = queries.stg_pull_requests_incremental(
        spark, messy_dir, target=folder.path
    )
    assert not diff_results(
        resumed_df, run_reference_sql("stg_pull_requests_incremental", messy_dir)
    )
    assert stage.table.version().folders[:-3] == first_version.folders


def test_staging_merges_only_new_runs_and_late_arriving_rows(spark, data, folder):
    raw_rows = [
        row(item(1, title="stored")),
        row(item(2, title="untouched"), "2025-05-01"),
    ]
    data_dir = data(raw_issues=raw_rows)
    store = RawStore.at(spark, data_dir)
    stage = IncrementalStage(folder, ISSUES)
    stage.catch_up(store)
    late_row = row(item(1, title="late", updated_at="2025-03-01"))
    add_file(
        data_dir, "raw_issues", [late_row, row(item(3, title="new"), "2025-07-01")]
    )

    stage.catch_up(store)
    assert tuples(stage.read(), "title") == [("late",), ("new",), ("untouched",)]
    _, merged_df = stage.table.read_upsert("merged")
    assert tuples(merged_df, "record_id") == [("1",), ("3",)]
    version = stage.table.version()
    stage.catch_up(store)
    assert stage.table.version() == version


def test_restated_fact_matches_full_rebuild(spark, data, folder):
    def build_monthly_fact(*issues):
        activity = Activity(spark, data(raw_issues=list(map(row, issues))))
        return kpis.issue_resolution(activity.issues, PINNED_SETTINGS)

    unchanged = item(1, created_at="2025-04-01", closed_at="2025-04-02")
    table = VersionedTable(folder, ["month"])
    table.replace(
        build_monthly_fact(
            unchanged, item(2, created_at="2025-01-01", closed_at="2025-02-01")
        )
    )
    reopened = item(2, created_at="2025-01-01")
    backfilled = item(3, created_at="2025-01-05", closed_at="2025-01-06")
    rebuilt_df = build_monthly_fact(
        unchanged, reopened, backfilled, item(4, created_at="2025-05-01")
    )

    assert tuples(restate(table, rebuilt_df), "month", "status") == [
        (at("2025-01-01"), "restated"),
        (at("2025-02-01"), "removed"),
        (at("2025-04-01"), "same"),
        (at("2025-05-01"), "added"),
    ]
    assert not diff_results(table.read(), rebuilt_df)


@pytest.mark.parametrize(
    "entity", [COMMITS, PULL_REQUESTS, ISSUES], ids=lambda entity: entity.name
)
def test_late_rows_and_split_runs_match_full_rebuild(spark, data, folder, entity):
    def make_snapshot(number, version, loaded_at="2025-09-01"):
        if entity == COMMITS:
            return row(commit(str(number), author=user(version)), loaded_at)
        return row(
            item(number, user(version), updated_at=f"2025-0{version}-01"), loaded_at
        )

    query = getattr(queries, f"stg_{entity.name}_incremental")
    model = STAGING_MODELS[entity]
    initial_rows = [
        make_snapshot(1, 1),
        make_snapshot(2, 2),
        make_snapshot(3, 1, "2026-01-05"),
    ]
    data_dir = data(**{entity.table: initial_rows})
    query(spark, data_dir, target=folder.path)
    late_rows = [
        make_snapshot(1, 2),
        make_snapshot(2, 1),
        make_snapshot(3, 2),
        make_snapshot(4, 1),
    ]
    add_file(data_dir, entity.table, late_rows)
    staged_df = query(spark, data_dir, target=folder.path).select(*model.columns)
    expected_authors = [("1", "2"), ("2", "2"), ("3", "1"), ("4", "1")]
    assert tuples(staged_df, "record_id", "author_id") == expected_authors
    assert not diff_results(staged_df, run_reference_sql(model.name, data_dir))


def test_increment_reads_only_load_date_partitions_with_new_rows(spark, data, folder):
    source = RawStore.at(
        spark, data(raw_issues=[row(item(n), f"2025-06-0{n}") for n in (1, 2, 3)])
    )
    store = RawStore(folder)
    store.fill(ISSUES, source.read(ISSUES))
    changed_df = store.read(
        ISSUES, ALL_LOADS.changed({"2025-06-02": 1}, store.rows_by_day(ISSUES))
    )
    assert tuples(changed_df, "record_id") == [("1",), ("3",)]
    assert "PartitionFilters: [load_date" in get_physical_plan(changed_df)


def test_incremental_build_writes_only_changed_rows(spark, data, folder):
    data_dir = data(raw_issues=[row(item(1)), row(item(2))])
    warehouse = Warehouse(folder)
    models = with_upstream(["int_issues"])

    def build_and_count_written(models) -> int:
        mtimes_before = get_file_mtimes(folder.path)
        build(Activity(spark, data_dir), warehouse, PINNED_SETTINGS, models)
        new_files = (
            path for path in get_file_mtimes(folder.path) if path not in mtimes_before
        )
        return sum(
            pq.read_metadata(path).num_rows
            for path in new_files
            if path.suffix == ".parquet"
        )

    assert [
        build_and_count_written(with_incremental_staging(models, warehouse))
        for _ in range(2)
    ] == [2, 0]
    add_file(data_dir, "raw_issues", [row(item(2, title="new"), "2025-07-01")])
    for selected_models, expected_count in [
        (with_incremental_staging(models, warehouse), 1),
        (models, 2),
    ]:
        assert build_and_count_written(selected_models) == expected_count
        titles = tuples(warehouse.table("int_issues"), "record_id", "title")
        assert titles == [("1", None), ("2", "new")]


def test_incremental_build_skips_marts_until_inputs_change(spark, data, folder):
    data_dir = data(raw_issues=[row(item(1, created_at="2026-03-02"))])
    warehouse = Warehouse(folder)
    marts = ["fact_issues", "fact_issues_monthly"]
    models = with_incremental_staging(
        with_partitioned_facts(with_upstream(marts)), warehouse
    )

    def build_and_list_rebuilt(now) -> list[str]:
        mtimes_before = get_file_mtimes(folder.path)
        build(
            Activity(spark, data_dir),
            warehouse,
            replace(PINNED_SETTINGS, now=now),
            models,
        )
        new_files = get_file_mtimes(folder.path).keys() - mtimes_before.keys()
        return [name for name in marts if any(name in path.parts for path in new_files)]

    assert [build_and_list_rebuilt(utc(2026, 3, day)) for day in (15, 16)] == [
        marts,
        [],
    ]
    assert build_and_list_rebuilt(utc(2026, 4, 1)) == ["fact_issues_monthly"]
    assert tuples(warehouse.table("fact_issues"), "record_id") == [("1",)]
    add_file(
        data_dir, "raw_issues", [row(item(2, created_at="2026-03-03"), "2026-04-01")]
    )
    assert build_and_list_rebuilt(utc(2026, 4, 1)) == marts
    assert tuples(warehouse.table("fact_issues_monthly"), "opened_count") == [(2,)]


def test_models_read_only_declared_settings(spark, empty_dir):
    activity = Activity(spark, empty_dir)
    built_dfs = {}
    for model in MODELS.values():
        declared_settings = SimpleNamespace(
            **{name: getattr(PINNED_SETTINGS, name) for name in model.settings_used}
        )
        built_dfs[model.name] = model.build(
            lambda name: built_dfs[name] if name in MODELS else activity.source(name),
            declared_settings,
        )


def test_restatement_updates_published_fact(spark, data, folder):
    data_dir = data(raw_issues=[row(item(1, closed_at="2025-02-01"))])
    warehouse = Warehouse(folder)
    build(
        Activity(spark, data_dir),
        warehouse,
        PINNED_SETTINGS,
        with_upstream(["fact_issues_monthly"]),
    )
    add_file(data_dir, "raw_issues", [row(item(1), "2025-07-01")])
    changes_df = queries.issues_monthly_restatement(spark, data_dir, target=folder.path)
    assert tuples(changes_df, "status") == [("removed",), ("same",)]
    assert tuples(warehouse.table("fact_issues_monthly")) == [
        (at("2025-01-01"), 1, 0, 0.0, None)
    ]
