"""Check that operators recover from lost shuffle output, as after an executor failure."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pytest

from repo_pulse.llm.jaccard import find_similarity_groups
from repo_pulse.llm.packing import pack_documents
from repo_pulse.llm.queries import BYTE_TOKENIZER
from repo_pulse.llm.suffix_array import remove_repeated_bytes
from repo_pulse.llm.suffix_trees import remove_repeated_passages
from repo_pulse.llm.token_files import read_token_files, write_token_files
from repo_pulse.llm.tokenizing import tokenizer_path
from repo_pulse.llm.top_k import quantize, search_top_k
from repo_pulse.sources.tables import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import to_multiset, documents, make_edge_case_corpus
from tests.llm.test_top_k import make_edge_case_vectors


@pytest.fixture(autouse=True)
def losses(spark, configure) -> Iterator[None]:
    """Unregister all map output once during every other job, forcing Spark to recompute it."""
    configure(
        {
            "spark.sql.shuffle.partitions": str(
                spark.sparkContext.defaultParallelism + 3
            ),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event, affected_jobs = Event(), set()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.002):
            if (
                new_jobs := {
                    job for job in status_tracker.getActiveJobsIds() if job % 2
                }
                - affected_jobs
            ):
                affected_jobs.update(new_jobs)
                map_output_tracker.removeOutputsOnExecutor("driver")

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        yield
        stop_event.set()
        future.result()
    stages = (
        stage
        for job in affected_jobs
        for stage in status_tracker.getJobInfo(job).stageIds
    )
    assert any(
        info and info.currentAttemptId
        for info in map(status_tracker.getStageInfo, stages)
    )


def test_top_k_search(spark):
    vectors = quantize(
        create_local_df(
            spark, make_edge_case_vectors(), "vec_id long, embedding array<double>"
        )
    )
    for stride in (7, 20, 50):
        actual = search_top_k(vectors, vectors.filter(f"vec_id % {stride} = 0"), k=5)
        assert to_multiset(actual) == to_multiset(
            brute_force.top_k(make_edge_case_vectors(), stride, k=5)
        )


def test_similarity_groups(spark):
    actual = find_similarity_groups(documents(spark, make_edge_case_corpus()))
    assert to_multiset(actual) == to_multiset(
        brute_force.jaccard_groups(make_edge_case_corpus(), 75, 5)
    )


def test_repeated_byte_removal(spark):
    actual = remove_repeated_bytes(documents(spark, make_edge_case_corpus()))
    assert to_multiset(actual) == to_multiset(
        brute_force.without_repeated_bytes(make_edge_case_corpus(), 200)
    )


def test_repeated_passage_removal(spark):
    actual = remove_repeated_passages(documents(spark, make_edge_case_corpus()))
    assert to_multiset(actual) == to_multiset(
        brute_force.deduplicate_passages(make_edge_case_corpus(), 13)
    )


def test_token_files_match_packed_sequences_without_duplicates(spark, folder):
    docs = documents(
        spark,
        [(doc_id, text) for doc_id, (_, text) in enumerate(make_edge_case_corpus())],
    )
    tokenizer = tokenizer_path(BYTE_TOKENIZER)
    ids_by_doc = {}
    next_offsets = {}
    chunks = pack_documents(docs, tokenizer, end_id=2).collect()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        ids_by_doc[chunk.doc_id] = ids_by_doc.get(chunk.doc_id, b"") + chunk.ids
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == next_offsets.get(chunk.sequence_id, 0)
        next_offsets[chunk.sequence_id] = chunk.offset + chunk.length
    write_token_files(docs, folder.path, tokenizer, end_id=2)
    assert to_multiset(
        read_token_files(spark, folder.path).select("doc_id", "ids")
    ) == to_multiset(ids_by_doc.items())
    assert len(ids_by_doc) == len(make_edge_case_corpus())
