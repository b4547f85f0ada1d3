"""Check byte-level and passage-level deduplication against brute-force implementations."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from repo_pulse.llm.exchange import pack, build_records, reduce_group, rebatch_by_key
from repo_pulse.llm.suffix_array import remove_repeated_bytes
from repo_pulse.llm.suffix_trees import find_deepest_nodes, remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpora import to_multiset, documents, make_edge_case_corpus


def test_removes_repeated_bytes_in_edge_cases(spark):
    letters = "".join(Random(2).choices("abcdefgh", k=399))
    threshold_texts = [f"<{letters[:200]}>", f"[{letters[:200]}]", *[letters[200:]] * 2]
    cross_document_texts = [letters[:100], letters[100:200]]
    rows = make_edge_case_corpus() + list(
        enumerate(threshold_texts + cross_document_texts, start=900)
    )
    actual = to_multiset(remove_repeated_bytes(documents(spark, rows)))
    assert actual == to_multiset(brute_force.without_repeated_bytes(rows, 200))
    assert (900, 202, ((1, 201),), b"<>") in actual


def test_multi_round_prefix_doubling_with_skewed_buckets_and_small_batches(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 37})
    rng = Random(3)
    rows = [
        (n, "".join(rng.choices("ab", [3, 1], k=rng.randint(0, 150))))
        for n in range(40)
    ]
    actual = remove_repeated_bytes(
        documents(spark, rows), 19, seed_bytes=4, bucket_rows=12
    )
    assert to_multiset(actual) == to_multiset(
        brute_force.without_repeated_bytes(rows, 19)
    )


@pytest.mark.parametrize("group_suffixes", [1 << 18, 64])
def test_removes_repeated_passages_in_edge_cases(spark, group_suffixes):
    rows = make_edge_case_corpus() + [(901, "echo " * 13), (902, "echo " * 12)]
    actual = remove_repeated_passages(
        documents(spark, rows), group_suffixes=group_suffixes
    )
    assert to_multiset(actual) == to_multiset(
        brute_force.deduplicate_passages(rows, 13)
    )


def test_prefix_extension_with_small_vocabulary(spark):
    rng = Random(4)
    rows = [(n, " ".join(rng.choices("abc", [8, 2, 1], k=60))) for n in range(60)]
    actual = remove_repeated_passages(
        documents(spark, rows), 9, group_suffixes=40, passes=2
    )
    assert to_multiset(actual) == to_multiset(brute_force.deduplicate_passages(rows, 9))


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(documents(spark, [])).collect() == []


def test_deepest_nodes_group_duplicate_paths():
    paths = np.array(
        [[1, 2, 3], [1, 2, 4], [7, 7, 7], [1, 2, 3], [7, 7, 7], [2, 2, 3]], np.uint32
    )
    leaves, nodes = find_deepest_nodes(paths)
    assert (leaves.tolist(), nodes.tolist()) == ([0, 3, 2, 4], [1, 1, 2, 2])


def test_reduce_group_bounds_buffer_size_for_hot_key():
    dtype = np.dtype([("key", "<i8")])
    buffer_sizes = []
    batch = pack(np.zeros(10, np.int64), build_records(dtype, key=np.ones(10)))

    def reduce_records(records):
        buffer_sizes.append(len(records))
        return len(records) - 1, records[:1]

    assert sum(reduce_group([batch] * 100, dtype, 20, reduce_records)) == 999
    assert max(buffer_sizes) <= 40


def test_rebatch_splits_on_key_boundaries():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [2, 2], [2, 3, 4])]
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert rebatched == [[1], [2, 2, 2, 2, 3], [4]]
