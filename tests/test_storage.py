"""Tests for versioned tables and the shared working directory."""

from __future__ import annotations

from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from repo_pulse.sources import versioned
from repo_pulse.sources.storage import Location, get_shared_folder
from repo_pulse.sources.tables import create_local_df
from repo_pulse.sources.versioned import VersionedTable
from tests.support import get_file_mtimes, get_physical_plan, tuples


def make_key_value_df(spark, values: dict):
    return create_local_df(spark, list(values.items()), "key int, value int")


@pytest.mark.parametrize("buckets, share", [(0, 0.25), (3, 1000)])
def test_upserts_and_deletes_match_dict_semantics(
    spark, folder, monkeypatch, buckets, share
):
    monkeypatch.setattr(versioned, "REWRITE_SHARE", share)
    monkeypatch.setattr(versioned, "MAX_CHANGE_SETS", 3)
    table, expected, rng = VersionedTable(folder, ["key"], buckets), {}, Random(2)
    for step in range(9):
        updates = {
            rng.randrange(12): rng.choice([None, 0, 0, step + 1]) for _ in range(6)
        }
        table.upsert(
            make_key_value_df(spark, updates), f"step_{step}", delete_where="value = 0"
        )
        expected = {
            key: value for key, value in (expected | updates).items() if value != 0
        }
        assert tuples(table.read()) == sorted(expected.items())
        assert len(table.version().folders) <= 4


def test_read_upsert_returns_previous_state_and_upserted_rows(spark, folder):
    table = VersionedTable(folder, ["key"])
    for label, updates in [
        ("first", {1: 1, 2: 1}),
        ("second", {2: 2}),
        ("last-second", {1: 3}),
    ]:
        table.upsert(make_key_value_df(spark, updates), label)
    assert list(map(tuples, table.read_upsert("first"))) == [[], [(1, 1), (2, 1)]]
    assert list(map(tuples, table.read_upsert("second"))) == [
        [(1, 1), (2, 1)],
        [(2, 2)],
    ]


def test_filtered_read_scans_once_and_matches_filtering_full_table(spark, folder):
    table = VersionedTable(folder, ["key"], buckets=2)
    batches = [
        {1: 1, 2: 1, 3: 1, 4: 1, None: 1},
        {2: 0, 3: 0, None: 2},
        {3: None, 5: 3, None: 3},
    ]
    for step, updates in enumerate(batches):
        table.upsert(
            make_key_value_df(spark, updates), f"step_{step}", delete_where="value = 0"
        )
    filtered_df = table.read(pick=lambda df: df.filter("key IS DISTINCT FROM 4"))
    assert tuples(filtered_df) == [(None, 1), (None, 3), (1, 1), (3, None), (5, 3)]
    assert tuples(filtered_df) == tuples(table.read().filter("key IS DISTINCT FROM 4"))
    assert get_physical_plan(filtered_df).count(") Scan parquet") == 1


def test_read_upsert_prunes_buckets_without_running_a_query(spark, folder, monkeypatch):
    table = VersionedTable(folder, ["key"], buckets=4)
    initial_values = dict.fromkeys(range(40), 1)
    for label, updates in [
        ("first", initial_values),
        ("second", {7: 2}),
        ("nothing", {}),
    ]:
        table.upsert(make_key_value_df(spark, updates), label)
    monkeypatch.setattr(
        type(table.read()), "collect", lambda _: pytest.fail("ran a query")
    )
    previous_df, upserted_df = table.read_upsert("second")
    assert len({Path(file).parent for file in previous_df.inputFiles()}) == 1
    assert (tuples(previous_df.filter("key = 7")), tuples(upserted_df)) == (
        [(7, 1)],
        [(7, 2)],
    )
    assert tuples(table.read_upsert("second", only_replaced=True)[0]) == [(7, 1)]
    assert list(map(tuples, table.read_upsert("first"))) == [
        [],
        list(initial_values.items()),
    ]
    assert list(map(tuples, table.read_upsert("nothing"))) == [[], []]


def test_failed_write_leaves_table_unchanged(spark, folder):
    table = VersionedTable(folder, ["key"])
    table.replace(make_key_value_df(spark, {1: 1}))
    failing_df = spark.range(9, numPartitions=3).select(
        expr("int(id) AS key"), expr("if(id = 8, raise_error('lost'), 2) AS value")
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df, "dying")
    assert tuples(table.read()) == [(1, 1)]
    assert not table.ends_with("dying")


def test_latest_version_in_long_log_is_found_with_few_existence_checks(
    spark, folder, monkeypatch
):
    writer = VersionedTable(folder, ["key"])
    writer.replace(make_key_value_df(spark, {1: 1}), "old")
    (first_log_file,) = Path(folder.path, "log").glob("*.json")
    for version in range(1, 3000):
        first_log_file.with_stem(f"{version:010}").write_text(
            first_log_file.read_text()
        )
    writer.upsert(make_key_value_df(spark, {2: 2}), "new")
    assert first_log_file.with_stem("0000003000").exists()

    exists_calls = []
    original_exists = Location.exists
    monkeypatch.setattr(
        Location,
        "exists",
        lambda location: exists_calls.append(location) or original_exists(location),
    )
    monkeypatch.setattr(Location, "_matches", lambda *_: pytest.fail("listed a folder"))
    reader = VersionedTable(folder, ["key"])
    assert (reader.ends_with("new"), reader.ends_with("old")) == (True, False)
    assert tuples(reader.read()) == [(1, 1), (2, 2)]
    assert len(exists_calls) < 30


def test_replace_retains_old_files_for_existing_readers(spark, folder):
    table = VersionedTable(folder)
    table.replace(make_key_value_df(spark, {1: 1}))
    old_snapshot_df = table.read()
    old_paths = table.paths(table.version())
    old_files = get_file_mtimes(folder.path)
    table.replace(make_key_value_df(spark, {2: 2}))
    assert (tuples(old_snapshot_df), tuples(table.read())) == ([(1, 1)], [(2, 2)])
    assert old_files.items() <= get_file_mtimes(folder.path).items()
    assert table.superseded() == old_paths


def make_fake_cluster_session(conf: dict):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/work"})
    assert get_shared_folder(session).path == "hdfs:///shared/work"


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session({}))
