"""Tests for ingestion into the raw tables."""

from __future__ import annotations

import json
import logging
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from repo_pulse.entities import COMMITS, ENTITIES, ISSUES, PULL_REQUESTS
from repo_pulse.ingest import audits, compaction, queries
from repo_pulse.ingest.loader import load_pages
from repo_pulse.ingest.marks import get_watermarks, get_stored_totals
from repo_pulse.models import staging
from repo_pulse.settings import PINNED_SETTINGS, utc
from repo_pulse.sources.raw_store import LoadRun, LoadWindow, RawStore
from repo_pulse.sources.schemas import SchemaMismatch
from repo_pulse.sources.tables import read_page_files, read_pages, read_repositories
from repo_pulse.sources.versioned import VersionedTable
from repo_pulse.streaming.queries import stream_land_pages
from tests.builders import add_file, commit, item, page, row
from tests.support import diff_results, get_file_mtimes, get_physical_plan, tuples

START = date(2023, 1, 1)


def test_load_appends_full_payloads_partitioned_by_date_and_sorted_by_id(
    spark, data, folder, caplog
):
    api_items = [
        item(n, title="größer 🐛", extra={"z": [1, None], "a": ""})
        for n in (30, 10, 20)
    ]
    api_items += [item(40, pull_request=None), item(50, updated_at="2022-12-31")]
    pages = read_pages(spark, data(api_pages=[page("issues", api_items)]))
    run = LoadRun(utc(2026, 3, 15, 23))

    with caplog.at_level(logging.INFO, "repo_pulse"):
        loads = load_pages(pages, RawStore(folder), run, START)

    assert loads[ISSUES].items.count() == 5
    assert "raw_issues: appended 3 rows, dropped 1 of another kind" in caplog.text
    (file,) = Path(folder.path).glob(
        "raw_issues.parquet/load_date=2026-03-15/*/*.parquet"
    )
    stored = pq.ParquetFile(file).read().to_pydict()
    assert stored["record_id"] == ["10", "20", "30"]
    assert stored["batch_id"] == [run.batch_id] * 3
    assert stored["data"][2] == json.dumps(
        api_items[0], separators=(",", ":"), ensure_ascii=False
    )
    assert RawStore(folder).read(COMMITS).isEmpty()


def test_watermark_is_exclusive_and_per_repository(spark, data):
    api_items = [item(n, updated_at=f"2025-05-0{n}") for n in (1, 2, 3)] + [
        item(4, updated_at=None)
    ]
    data_dir = data(
        raw_pull_requests=[row(item(9, updated_at="2025-05-02"))],
        api_pages=[
            page("pull_requests", api_items),
            page("pull_requests", api_items[:1], repo_id=2),
        ],
    )
    appended_df = queries.load_pull_requests(spark, data_dir)
    assert tuples(appended_df, "repo_id", "record_id") == [(1, "3"), (2, "1")]


def test_rerun_without_new_data_leaves_input_and_target_unchanged(spark, data, folder):
    pages = [page("commits", [commit("b", "2025-02-01")])]
    data_dir = data(raw_commits=[row(commit("a"))], api_pages=pages)
    input_mtimes = get_file_mtimes(data_dir)
    assert queries.load_commits(spark, data_dir, target=folder.path).count() == 1
    target_mtimes = get_file_mtimes(folder.path)
    assert queries.load_commits(spark, data_dir, target=folder.path).isEmpty()
    assert (get_file_mtimes(data_dir), get_file_mtimes(folder.path)) == (
        input_mtimes,
        target_mtimes,
    )
    assert tuples(RawStore(folder).read(COMMITS), "record_id") == [("a",), ("b",)]


def test_load_creates_missing_raw_table(spark, tmp_path):
    add_file(
        tmp_path,
        "api_pages",
        [page("commits", [commit("a"), commit("old", "2022-12-31")])],
    )
    report = queries.load_activity_run(spark, str(tmp_path))
    assert tuples(report) == [
        ("commits", 1, "2023-01-01", 0, 2, 1, 1, "2025-01-01T00:00:00Z")
    ]


def test_cached_watermarks_are_reused_until_raw_files_change(spark, data):
    pages = [page("issues", [item(2, updated_at="2025-02-02")])]
    data_dir = data(raw_issues=[row(item(1))], api_pages=pages)
    store = RawStore.at(spark, data_dir)
    load_pages(read_pages(spark, data_dir), store, LoadRun(), START, [ISSUES])
    mtimes_before = get_file_mtimes(data_dir)
    assert tuples(get_stored_totals(store, ISSUES)) == [(1, 2, "2025-02-02T00:00:00Z")]
    assert get_file_mtimes(data_dir) == mtimes_before

    (run_dir,) = Path(data_dir).glob("raw_issues.parquet/*/run=*")
    late_store = RawStore.at(
        spark, data(raw_issues=[row(item(3, updated_at="2025-03-03"))])
    )
    late_store.read(ISSUES).write.mode("append").parquet(str(run_dir))
    assert tuples(get_stored_totals(store, ISSUES)) == [(1, 3, "2025-03-03T00:00:00Z")]


def test_load_updates_totals_without_recounting_table(spark, data, monkeypatch):
    api_items = [item(2, updated_at="2025-02-02"), item(3, updated_at=None)]
    raw_rows = [
        row(item(1)),
        row(item(1)),
        {**row(item(4), repo=None), "loaded_at": None},
    ]
    data_dir = data(raw_issues=raw_rows, api_pages=[page("issues", api_items)])
    store = RawStore.at(spark, data_dir)
    pages = read_pages(spark, data_dir)
    run = LoadRun()
    original_rows_by_day = RawStore.rows_by_day
    calls = []
    monkeypatch.setattr(
        RawStore,
        "rows_by_day",
        lambda *args: calls.append(args) or original_rows_by_day(*args),
    )

    def load_and_get_totals(run):
        return tuples(load_pages(pages, store, run, START, [ISSUES])[ISSUES].after)

    totals = [(None, 1, "2025-01-01T00:00:00Z"), (1, 4, "2025-02-02T00:00:00Z")]
    assert load_and_get_totals(run) == totals
    assert len(calls) == 1
    assert VersionedTable(store.root / "marks" / "issues").notes() == store.rows_by_day(
        ISSUES
    )
    # A retried run appends nothing. A new run on the same day re-appends the undated issue.
    assert load_and_get_totals(run) == totals
    assert load_and_get_totals(LoadRun(run.loaded_at)) == [
        totals[0],
        (1, 5, "2025-02-02T00:00:00Z"),
    ]


def test_watermark_totals_pick_up_file_added_during_run(spark, data, monkeypatch):
    data_dir = data(raw_issues=[row(item(1))])
    store = RawStore.at(spark, data_dir)
    original_replace = VersionedTable.replace

    def add_file_then_replace(*args, **kwargs):
        add_file(data_dir, "raw_issues", [row(item(2))])
        original_replace(*args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "replace", add_file_then_replace)
        get_stored_totals(store, ISSUES)
    assert tuples(get_stored_totals(store, ISSUES), "stored_rows") == [(2,)]


def test_watermarks_after_load_parse_only_dates_with_late_files(spark, data, folder):
    data_dir = data(
        raw_issues=[row(item(1))], api_pages=[page("commits", [commit("a")])]
    )
    queries.load_activity_run(spark, data_dir, target=folder.path)
    assert "from_json" not in get_physical_plan(
        queries.high_water_marks(spark, data_dir, target=folder.path)
    )
    add_file(
        data_dir, "raw_issues", [row(item(2, updated_at="2025-07-07"), "2025-08-01")]
    )
    watermarks_df = queries.high_water_marks(spark, data_dir, target=folder.path)
    assert "GreaterThanOrEqual(loaded_at,2025-08-01" in get_physical_plan(watermarks_df)
    assert ("issues", "2025-07-07T00:00:00Z") in tuples(watermarks_df, "entity", "mark")


@pytest.mark.parametrize("load", [queries.load_issues, stream_land_pages])
def test_load_preserves_unpaired_surrogates_and_numeric_literals(
    spark, data, folder, load
):
    # Synthetic test data: strings truncated mid-emoji, and numbers that a double cannot represent.
    titles = [
        "cut \ud83d",
        "\udc1b cut",
        "\ud83d🐛\udc1b",
        "\\ud83d\udc1b",
        'v1.50, "2.0"]',
    ]
    labels = [[{"name": title}, {"name": "bug"}] for title in titles]
    numbers = "[0.12345678901234567890123,12345678.5,1e400,-0,1.50E-7,123456789012345678901234]"
    api_items = [
        item(n + 1, title=titles[n], labels=labels[n], score="?") for n in range(5)
    ]
    body = json.dumps(api_items).replace('"?"', numbers)
    load(spark, data(api_pages=[page("issues", body)]), target=folder.path)
    raw_df = RawStore(folder).read(ISSUES)
    payloads = [text for _, text in tuples(raw_df, "record_id", "data")]
    assert list(map(json.loads, payloads)) == json.loads(body)
    assert all(numbers in text for text in payloads)
    staged_rows = tuples(staging.stage(raw_df, ISSUES), "record_id", "labels")
    assert [json.loads(text) for _, text in staged_rows] == labels


def test_append_rejects_null_payload(spark, folder):
    items_df = spark.range(1).selectExpr(
        "'a' AS record_id", "string(NULL) AS data", "id AS repo_id"
    )
    with pytest.raises(Exception, match="has no payload"):
        RawStore(folder).create().append(COMMITS, items_df, LoadRun())
    assert RawStore(folder).read(COMMITS).isEmpty()


def test_append_is_atomic_and_idempotent(spark, folder):
    store, run = RawStore(folder).create(), LoadRun()
    items_df = spark.range(100).selectExpr(
        "string(id) AS record_id", "'{}' AS data", "id AS repo_id"
    )
    failing_df = items_df.withColumn(
        "data", expr("if(repo_id = 99, raise_error('lost'), data)")
    )
    with pytest.raises(Exception, match="lost"):
        store.append(COMMITS, failing_df, run)
    assert store.read(COMMITS).isEmpty()
    store.append(COMMITS, items_df, run)
    store.append(COMMITS, items_df, run)
    assert store.read(COMMITS).count() == 100


def test_load_window_prunes_load_date_partitions(spark, data, folder):
    days = ["2025-12-31 23:59:59", "2026-01-01", "2026-01-02"]
    source = RawStore.at(
        spark, data(raw_commits=[row(commit(day), day) for day in days])
    )
    RawStore(folder).fill(COMMITS, source.read(COMMITS))
    window_df = RawStore(folder).read(
        COMMITS, LoadWindow(utc(2026, 1, 1), utc(2026, 1, 2))
    )
    assert tuples(window_df, "record_id") == [("2026-01-01",)]
    assert "PartitionFilters: [isnotnull(load_date" in get_physical_plan(window_df)


def test_raw_store_rejects_schema_mismatch_and_cloning_onto_itself(spark, folder):
    store = RawStore(folder)
    spark.range(1).selectExpr("id AS record_id").write.parquet(
        store.folder(ISSUES).path
    )
    with pytest.raises(
        SchemaMismatch, match="record_id should be string but is bigint"
    ):
        store.clone(folder / "copy").check_schema(ISSUES)
    with pytest.raises(ValueError, match="onto itself"):
        store.clone(folder)


def test_loads_pages_from_json_files(spark, tmp_path, folder):
    pages_dir = tmp_path / "pages" / "pull_requests" / "7" / "100"
    pages_dir.mkdir(parents=True)
    (pages_dir / "1.json").write_text(json.dumps([item(1), item(2)], indent=2))
    (pages_dir / "2.json").write_text("[]")
    # Synthetic test data, truncated on purpose.
    (pages_dir / "3.json").write_text(json.dumps([item(3)])[:-5])
    pages = read_page_files(spark, str(tmp_path / "pages"))
    load_pages(pages, RawStore(folder), LoadRun(), START, [PULL_REQUESTS])
    raw_df = RawStore(folder).read(PULL_REQUESTS)
    assert tuples(raw_df, "repo_id", "record_id") == [(7, "1"), (7, "2")]


def test_page_audit_quarantines_unusable_responses(spark, data, folder):
    # Synthetic error responses, and a body that is truncated on purpose.
    pages = [
        page("issues", [item(1)]),
        page("issues", '[{"id": 2'),
        page("issues", "Rate Limit hit", status=403),
        page("issues", None, status=None),
    ]
    queries.load_page_audit(spark, data(api_pages=pages), folder.path)
    quarantined_df = spark.read.parquet((folder / "unusable_pages").path)
    assert tuples(quarantined_df, "reason", "body") == [
        ("broken", '[{"id": 2'),
        ("failed", None),
        ("rate_limited", "Rate Limit hit"),
    ]


def test_repair_backfills_missed_records_without_changing_watermarks(
    spark, messy_dir, folder
):
    assert not queries.load_missed_repair(
        spark, messy_dir, target=folder.path
    ).isEmpty()
    repaired_tables = RawStore(folder).tables()
    assert audits.find_missed_records(
        read_pages(spark, messy_dir), repaired_tables, START
    ).isEmpty()
    watermarks_df = get_watermarks(
        RawStore(folder), read_repositories(spark, messy_dir), PINNED_SETTINGS
    )
    assert not diff_results(watermarks_df, queries.high_water_marks(spark, messy_dir))


def test_compaction_preserves_staged_rows_and_is_idempotent(spark, messy_dir, folder):
    report = queries.raw_snapshot_compaction(spark, messy_dir, folder.path)
    assert not report.filter("rows_after < rows_before").isEmpty()
    for entity in ENTITIES:
        raw_df, compacted_df = RawStore.at(spark, messy_dir).read(entity), RawStore(
            folder
        ).read(entity)
        staged_dfs = [
            staging.stage(df, entity).drop("loaded_at") for df in (raw_df, compacted_df)
        ]
        assert not diff_results(*staged_dfs)
        assert not diff_results(
            compaction.deduplicate_snapshots(compacted_df), compacted_df
        )
    with pytest.raises(FileExistsError):
        queries.raw_snapshot_compaction(spark, messy_dir, messy_dir)


def test_compaction_handles_duplicates_reverted_payloads_and_nulls(spark, data):
    # Synthetic test data: each letter is a payload, with one string of letters per load month.
    def make_snapshots(record, *payloads, **overrides):
        return [
            {**row(letter, f"2025-0{month}-01", record=record), **overrides}
            for month, letters in enumerate(payloads, start=1)
            for letter in letters
        ]

    rows = make_snapshots("returns", "aa", "ab", "b", "a") + make_snapshots(
        "no id", "aa", "a", record_id=None
    )
    rows += make_snapshots("no data", "aa", "a", data=None) + make_snapshots(
        "no repo", "aa", "a", repo_id=None
    )
    rows += make_snapshots("mixed", "ac", repo_id=None) + make_snapshots(
        "mixed", "b", "b", "b"
    )
    rows += make_snapshots("both", "b", "b") + make_snapshots(
        "both", "", "a", data=None
    )
    rows += make_snapshots("both", "", "c", repo_id=None, batch_id="first")
    store = RawStore.at(spark, data(raw_issues=rows))
    compacted_df = compaction.deduplicate_snapshots(store.read(ISSUES))
    load_months = expr("sort_array(collect_list(month(loaded_at)))")
    assert dict(compacted_df.groupBy("record_id").agg(load_months).collect()) == {
        "returns": [1, 2, 4],
        None: [1, 2],
        "no data": [1, 2],
        "no repo": [1, 2],
        "mixed": [1, 1, 2],
        "both": [1, 2, 2],
    }
    assert compaction.deduplicate_snapshots(store.read(COMMITS)).isEmpty()
