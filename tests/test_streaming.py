"""Check that streaming jobs match the batch results across micro-batches, restarts and retries."""

from __future__ import annotations

from contextlib import suppress
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from repo_pulse.entities import ISSUES, PULL_REQUESTS
from repo_pulse.models import staging
from repo_pulse.sources.raw_store import RawStore
from repo_pulse.sources.tables import Feed
from repo_pulse.sources.versioned import VersionedTable
from repo_pulse.streaming import models, queries
from tests.builders import add_file, at, commit, item, page, row, user
from tests.messy import generate_messy_tables
from tests.support import diff_results, get_file_mtimes, run_reference_sql, tuples

JOBS = [
    queries.stream_land_pages,
    queries.stream_stg_pull_requests,
    queries.stream_issues_monthly,
    queries.stream_dim_contributors,
    queries.stream_commit_daily_counts,
    queries.stream_pull_request_transitions,
]


def fail_after(write_fn):
    def wrapper(*args, **kwargs):
        write_fn(*args, **kwargs)
        raise OSError("lost after a write")

    return wrapper


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_recovers_from_failure_after_any_write_without_data_loss_or_duplicates(
    spark, data, folder, monkeypatch, job
):
    tables = generate_messy_tables(seed=29)
    data_dir = data(**{name: rows[::2] for name, rows in tables.items()})
    job(spark, data_dir, folder.path)
    for name, rows in tables.items():
        add_file(data_dir, name, rows[1::2])

    monkeypatch.setattr(VersionedTable, "upsert", fail_after(VersionedTable.upsert))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(RawStore, "append", fail_after(RawStore.append))
        job(spark, data_dir, folder.path)
    for _ in range(2):
        # A job that writes multiple tables fails again after writing each remaining table.
        with suppress(StreamingQueryException):
            job(spark, data_dir, folder.path)
    result_df = job(spark, data_dir, folder.path)
    assert not diff_results(result_df, run_reference_sql(job.__name__, data_dir))


def test_landing_assigns_one_id_and_load_time_per_batch_and_is_idempotent(
    spark, data, folder
):
    data_dir = data(
        api_pages=[page("issues", [item(1)]), page("pull_requests", [item(2)])]
    )
    add_file(
        data_dir,
        "api_pages",
        [page("issues", [item(1)]), page("issues", None, status=500)],
    )
    landed_df = queries.stream_land_pages(spark, data_dir, folder.path, batch_files=1)
    assert tuples(landed_df, "record_id", "copies") == [("1", 2), ("2", 1)]
    raw_df = RawStore(folder).read(ISSUES).union(RawStore(folder).read(PULL_REQUESTS))
    assert raw_df.select("batch_id", "loaded_at").distinct().count() == 2
    assert tuples(spark.read.parquet(f"{folder}/unusable_pages"), "reason") == [
        ("failed",)
    ]

    original_mtimes = get_file_mtimes(folder.path)
    queries.stream_land_pages(spark, data_dir, folder.path)
    assert get_file_mtimes(folder.path) == original_mtimes


def test_reopened_issue_is_retracted_from_monthly_closed_count(spark, data, folder):
    data_dir = data(raw_issues=[row(item(1, closed_at="2025-02-10"), "2025-03-01")])
    assert queries.stream_issues_monthly(spark, data_dir, folder.path).count() == 2
    add_file(data_dir, "raw_issues", [row(item(1), "2025-04-01")])
    monthly_df = queries.stream_issues_monthly(spark, data_dir, folder.path)
    assert tuples(monthly_df) == [(1, at("2025-01-01"), 1, 0, 0.0)]


def test_state_is_stored_on_disk_and_session_conf_is_unchanged(spark, data, folder):
    original_conf = spark.conf.getAll
    queries.stream_commit_daily_counts(
        spark, data(raw_commits=[row(commit("a"))]), folder.path
    )
    assert any(path.suffix == ".changelog" for path in get_file_mtimes(folder.path))
    assert spark.conf.getAll == original_conf


def test_contributor_is_deleted_when_last_contribution_is_reassigned(
    spark, data, folder
):
    data_dir = data(raw_commits=[row(commit("a", author=user(1)), "2025-03-01")])
    queries.stream_dim_contributors(spark, data_dir, folder.path)
    add_file(data_dir, "raw_commits", [row(commit("a", author=user(2)), "2025-04-01")])
    contributors_df = queries.stream_dim_contributors(spark, data_dir, folder.path)
    assert tuples(contributors_df, "author_id") == [("2",)]


def test_only_changed_contributions_are_upserted(spark, data, folder):
    def make_commit_rows(loaded_at, **authors):
        return [
            row(commit(sha, author=author_id and user(author_id)), loaded_at)
            for sha, author_id in authors.items()
        ]

    data_dir = data(
        raw_commits=make_commit_rows(
            "2025-03-01", same=1, moved=2, lost=3, found=None, cut=4
        )
    )
    queries.stream_dim_contributors(spark, data_dir, folder.path)
    # Synthetic payload, intentionally truncated.
    updates = [row('{"sha": "cut"', "2025-04-01", record="cut")]
    updates += make_commit_rows("2025-04-01", same=1, moved=5, lost=None, found=6) * 2
    add_file(data_dir, "raw_commits", updates)
    contributors_df = queries.stream_dim_contributors(spark, data_dir, folder.path)
    assert not diff_results(
        contributors_df, run_reference_sql("stream_dim_contributors", data_dir)
    )
    contributions_table = VersionedTable(
        folder / "contributions_by_account", ["author_id"]
    )
    assert tuples(
        contributions_table.read_upsert("batch_1")[1],
        "author_id",
        "record_id",
        "change",
    ) == [
        ("2", "moved", "lost"),
        ("3", "lost", "lost"),
        ("4", "cut", "lost"),
        ("5", "moved", "given"),
        ("6", "found", "given"),
    ]
    add_file(data_dir, "raw_commits", updates)
    assert not diff_results(
        queries.stream_dim_contributors(spark, data_dir, folder.path), contributors_df
    )


def test_late_arriving_snapshot_updates_transition_time(spark, data, folder):
    initial_snapshots = [
        item(1, draft=True, updated_at="2025-01-01"),
        item(1, updated_at="2025-01-09"),
    ]
    data_dir = data(raw_pull_requests=list(map(row, initial_snapshots)))
    queries.stream_pull_request_transitions(spark, data_dir, folder.path)
    add_file(data_dir, "raw_pull_requests", [row(item(1, updated_at="2025-01-05"))])
    transitions_df = queries.stream_pull_request_transitions(
        spark, data_dir, folder.path
    )
    assert tuples(transitions_df, "changed_at", "from_status", "to_status") == [
        (at("2025-01-01"), None, "draft"),
        (at("2025-01-05"), "draft", "open"),
    ]


def test_staging_job_consumes_newly_landed_records(spark, data, folder):
    raw_path = RawStore(folder / "raw").create().root.path
    job = models.build_staging_job(Feed(spark, raw_path), ISSUES, folder / "staged")
    assert job.catch_up().isEmpty()
    streaming_query = job.start(interval="1 second")
    try:
        queries.stream_land_pages(
            spark, data(api_pages=[page("issues", [item(1)])]), raw_path
        )
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert tuples(job.result(), "issue_number") == [("1",)]


def test_payloads_break_ties_across_batches_without_being_stored(spark, data, folder):
    def make_snapshot(number, state):
        return row(
            item(number, state=state, body=Random(number).randbytes(500_000).hex())
        )

    data_dir = data(
        raw_pull_requests=[make_snapshot(1, "closed"), make_snapshot(2, "open")]
    )
    add_file(
        data_dir,
        "raw_pull_requests",
        [make_snapshot(1, "open"), make_snapshot(2, "closed")],
    )
    staged_df = queries.stream_stg_pull_requests(
        spark, data_dir, folder.path, batch_files=1
    )
    assert tuples(staged_df, "record_id", "state") == [("1", "open"), ("2", "open")]
    assert folder.size() < 100_000


def test_only_tied_payloads_are_reparsed(spark, data, folder, monkeypatch):
    def make_commit_row(sha, author_id, loaded_at):
        return row(commit(sha, author=user(author_id)), loaded_at)

    untied_rows = [
        make_commit_row(f"c{number}", 9, "2025-04-01") for number in range(200)
    ]
    first_batch = [
        make_commit_row("a", 1, "2025-03-01"),
        make_commit_row("b", 4, "2025-05-01"),
    ]
    second_batch = [
        make_commit_row("a", 2, "2025-03-01"),
        make_commit_row("b", 3, "2025-05-01"),
    ]
    data_dir = data(
        raw_commits=[*first_batch, *untied_rows],
        raw_pull_requests=[row(item(1), "2025-04-01")],
    )
    queries.stream_dim_contributors(spark, data_dir, folder.path)
    add_file(data_dir, "raw_commits", second_batch)
    original_snapshots = staging.snapshots
    parsed_ids = []

    def snapshots_spy(raw_df, entity):
        if not raw_df.isStreaming:
            parsed_ids.extend(tuples(raw_df, "record_id"))
        return original_snapshots(raw_df, entity)

    monkeypatch.setattr(staging, "snapshots", snapshots_spy)
    contributors_df = queries.stream_dim_contributors(spark, data_dir, folder.path)
    assert not diff_results(
        contributors_df, run_reference_sql("stream_dim_contributors", data_dir)
    )
    assert parsed_ids == [("a",), ("a",), ("b",), ("b",)]


def test_single_record_batch_reads_one_bucket(spark, data, folder, monkeypatch):
    data_dir = data(raw_pull_requests=[row(item(number)) for number in range(1, 60)])
    queries.stream_stg_pull_requests(spark, data_dir, folder.path)
    add_file(
        data_dir, "raw_pull_requests", [row(item(7, state="closed"), "2025-07-01")]
    )
    original_read = VersionedTable.read
    bucket_counts = []

    def read_spy(*args, **kwargs):
        df = original_read(*args, **kwargs)
        bucket_counts.append(len({Path(file).parent.name for file in df.inputFiles()}))
        return df

    monkeypatch.setattr(VersionedTable, "read", read_spy)
    staged_df = queries.stream_stg_pull_requests(spark, data_dir, folder.path)
    assert bucket_counts == [1, models.DEFAULT_BUCKETS]
    assert tuples(staged_df.filter("state = 'closed'"), "record_id") == [("7",)]
