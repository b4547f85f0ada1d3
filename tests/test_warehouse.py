"""Building, testing and querying the warehouse."""

from __future__ import annotations

import inspect
import logging
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import ParseException

from repo_pulse.expected_sql import statements
from repo_pulse.models import queries as models
from repo_pulse.models.activity import Activity
from repo_pulse.models.catalog import CORE_MODELS, LAYERS, MODELS, with_upstream
from repo_pulse.plans import queries
from repo_pulse.plans.build import BuildFailed, build, build_gated
from repo_pulse.plans.warehouse import Warehouse
from repo_pulse.quality.data_tests import not_null, primary_key, run_tests
from repo_pulse.quality.quarantine import UnreadablePayloads
from repo_pulse.quality.queries import staging_quarantine
from repo_pulse.queries import discover_queries
from repo_pulse.session import run_concurrently
from repo_pulse.settings import PINNED_SETTINGS
from repo_pulse.sources.tables import create_local_df
from tests.builders import add_file, commit, item, row, user
from tests.support import diff_results, get_physical_plan, run_reference_sql, tuples


@pytest.fixture(scope="module")
def built(spark, messy_dir, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse.at(
        spark, str(tmp_path_factory.mktemp("built") / "it's a warehouse")
    )
    build(Activity(spark, messy_dir), warehouse, PINNED_SETTINGS, list(MODELS.values()))
    return warehouse


@pytest.mark.parametrize("name", MODELS)
def test_a_model_is_published_with_its_rows_and_descriptions(
    spark, built, messy_dir, name
):
    assert not diff_results(built.table(name), run_reference_sql(name, messy_dir))
    entry = spark.catalog.getTable(built.full_name(name))
    assert entry.description == MODELS[name].description
    assert entry.tableType == ("VIEW" if name.startswith("int_") else "EXTERNAL")
    comments = {
        field.name: field.metadata["comment"] for field in built.table(name).schema
    }
    assert comments == {
        column: MODELS[name].meaning(column) for column in MODELS[name].columns
    }


def test_a_column_is_described_as_it_is_meant_in_each_model():
    names = ("fact_pull_requests", "dim_users", "dim_repositories")
    assert len({MODELS[name].meaning("commit_count") for name in names}) == 3


def test_analyses_of_a_built_warehouse_need_no_raw_table(
    spark, built, messy_dir, tmp_path
):
    for table in ("repositories.parquet", "raw_pull_request_details.parquet"):
        shutil.copytree(Path(messy_dir, table), tmp_path / table)

    def run(query):
        return query(spark, str(tmp_path), warehouse=built.root.path).toArrow()

    able = [
        q
        for q in discover_queries().values()
        if "warehouse" in inspect.signature(q).parameters
    ]
    assert len(able) > 25
    for query, rows in run_concurrently(spark, run, able).items():
        if query.__name__ in statements():
            assert not diff_results(
                rows, run_reference_sql(query.__name__, messy_dir)
            ), query.__name__


def test_each_layer_holds_its_models_and_nothing_else(spark, built):
    for layer in LAYERS:
        found = spark.sql(f"SHOW TABLES IN {built.name}_{layer}").filter(
            "NOT isTemporary"
        )
        expected = [(model.name,) for model in MODELS.values() if model.layer == layer]
        assert tuples(found, "tableName") == sorted(expected)


def test_another_catalog_can_attach_what_was_published(built):
    attached = Warehouse(built.root, "attached_later").attach()
    for name in ("int_issues", "dim_contributors"):
        assert not diff_results(attached.table(name), built.table(name))


def test_sql_takes_plain_names_parameters_and_its_own_with_clause(built):
    statement = """
        WITH busy AS (SELECT * FROM Fact_Issues_Monthly WHERE opened_count >= :least)
        SELECT opened_count FROM busy ORDER BY 1 DESC -- fact_issues is only mentioned
    ;"""
    counts = [found[0] for found in built.sql(statement, {"least": 10}).collect()]
    everything = tuples(built.table("fact_issues_monthly"), "opened_count")
    assert counts == [count for (count,) in reversed(everything) if count >= 10]


def test_sql_runs_only_queries(built):
    with pytest.raises(ParseException):
        built.sql(f"DROP TABLE {built.full_name('fact_issues')}")


def test_a_rerun_replaces_tables_and_views(spark, data, folder):
    warehouse = Warehouse(folder)
    wanted = with_upstream(["fact_issues"])
    for numbers in ([1, 2], [3]):
        activity = Activity(
            spark, data(raw_issues=[row(item(number)) for number in numbers])
        )
        build(activity, warehouse, PINNED_SETTINGS, wanted)
        for model in wanted:
            assert tuples(warehouse.table(model.name), "record_id") == [
                (str(n),) for n in numbers
            ]


def test_somebody_elses_table_is_never_dropped(spark, empty_dir, folder):
    spark.sql(f"CREATE SCHEMA taken_staging LOCATION '{folder}/theirs'")
    spark.range(3).write.saveAsTable("taken_staging.stg_issues")
    warehouse = Warehouse(folder, "taken")
    with pytest.raises(ValueError, match="not published by this library"):
        build(
            Activity(spark, empty_dir),
            warehouse,
            PINNED_SETTINGS,
            [MODELS["stg_issues"]],
        )
    assert spark.table("taken_staging.stg_issues").count() == 3


def test_a_failed_test_keeps_the_earlier_version_of_all_downstream(spark, data, folder):
    warehouse = Warehouse(folder)
    commits = [row(commit("a", author=user(1)))]
    sound = data(
        raw_commits=commits, raw_pull_requests=[row(item(1))], raw_issues=[row(item(1))]
    )
    build_gated(Activity(spark, sound), warehouse, PINNED_SETTINGS)

    twins = [row({**item(n), "number": 7}) for n in (1, 2)]
    flawed = data(raw_pull_requests=[row(item(1)), row(item(2))], raw_issues=twins)
    with pytest.raises(BuildFailed, match="stg_issues"):
        queries.warehouse_build_gated(spark, flawed, target=folder.path, strict=True)

    results = warehouse.audit_table("run_results").read()
    assert results.count() == len(CORE_MODELS)
    assert tuples(results.filter("status != 'passed'")) == [
        ("fact_issues", "skipped", None, None),
        ("fact_issues_monthly", "skipped", None, None),
        ("int_issues", "skipped", None, None),
        ("mart_contributor_activity", "skipped", None, None),
        ("stg_issues", "failed", 1, 2),
    ]
    assert warehouse.table("fact_issues").count() == 1
    assert warehouse.table("fact_pull_requests").count() == 2


def test_a_failed_raw_test_stops_its_staging_model(spark, data, folder):
    activity = Activity(spark, data(raw_issues=[{**row(item(1)), "batch_id": None}]))
    with pytest.raises(BuildFailed, match="raw_issues"):
        build_gated(
            activity, Warehouse(folder), PINNED_SETTINGS, [MODELS["stg_issues"]]
        )
    assert not Warehouse(folder).stored("stg_issues").exists()


def test_data_tests_count_null_rows_and_repeated_values(spark):
    values = [
        (1, "a", 1),
        (1, "a", 2),
        (1, "a", 3),
        (2, "a", 3),
        (2, None, 4),
        (2, None, None),
    ]
    rows = create_local_df(spark, values, "scope int, name string, code int")
    tests = (
        primary_key("name", within=["scope"]) + primary_key("code") + not_null("scope")
    )
    assert tuples(
        run_tests("t", rows, tests), "column_name", "test_name", "failures"
    ) == [
        ("code", "not_null", 1),
        ("code", "unique", 1),
        ("name", "not_null", 2),
        ("name", "unique", 1),
        ("scope", "not_null", 0),
    ]


def test_a_single_model_reports_its_failed_tests(spark, data, folder, caplog):
    with caplog.at_level(logging.WARNING):
        models.stg_issues(spark, data(raw_issues=[row({"id": 1})]), folder.path)
    assert "not_null on stg_issues.issue_number: 1 failures" in caplog.text
    history = spark.read.json(f"{folder}/audit/test_history")
    assert tuples(history, "test_name", "failures") == [("not_null", 1), ("unique", 0)]


def test_quarantine_splits_the_records_and_strict_mode_stages_nothing(
    spark, data, folder
):
    bad = row(item(2, comments="n/a"))
    data_dir = data(raw_issues=[row(item(1)), bad])
    warehouse = Warehouse(folder)
    with pytest.raises(UnreadablePayloads):
        staging_quarantine(spark, data_dir, folder.path, strict=True)
    assert not warehouse.stored("stg_issues").exists()

    problems = staging_quarantine(spark, data_dir, folder.path)
    assert tuples(problems) == [("issues", "2", "comments", 1, "bad_count", "n/a")]
    assert tuples(warehouse.audit_table("quarantine").read(), "data") == [
        (bad["data"],)
    ]
    assert tuples(warehouse.table("stg_issues"), "record_id") == [("1",)]


def test_partitioned_facts_are_whole_clustered_pruned_and_replaced(
    spark, messy_dir, folder
):
    for _ in range(2):
        queries.facts_partitioned_publish(spark, messy_dir, target=folder.path)
    for name in ("fact_pull_requests", "fact_issues"):
        table = Warehouse(folder).table(name)
        assert not diff_results(
            table.drop("partition_day"), run_reference_sql(name, messy_dir)
        )
        undated = table.filter("partition_day IS NULL")
        assert "PartitionFilters: [isnull(partition_day" in get_physical_plan(undated)
    for file in Path(folder.path).rglob("*.parquet"):
        authors = pq.ParquetFile(file).read()["author_id"].drop_null().to_pylist()
        assert authors == sorted(authors)


@pytest.mark.parametrize("given", ["messy_dir", "empty_dir"])
@pytest.mark.parametrize(
    "refresh", [queries.refresh_end_to_end, queries.refresh_incremental]
)
def test_a_refresh_equals_a_build_over_stored_and_new_rows(
    spark, request, refresh, given, tmp_path, folder
):
    data_dir = request.getfixturevalue(given)
    extended = shutil.copytree(data_dir, tmp_path / "extended")
    appended = tuples(
        run_reference_sql("appended_items", data_dir),
        "entity",
        "data",
        "repo_id",
        "record_id",
    )
    for name in ("commits", "pull_requests", "issues"):
        new = [
            row(text, "2026-03-15 12:00", *ids)
            for kind, text, *ids in appended
            if kind == name
        ]
        add_file(extended, f"raw_{name}", new)
    kpis = refresh(spark, data_dir, target=folder.path)
    assert not diff_results(
        kpis, run_reference_sql("kpi_series", extended).select(kpis.columns)
    )
    report = Warehouse(folder).audit_table("data_tests").read()
    assert not diff_results(report, run_reference_sql("data_tests_report", extended))
