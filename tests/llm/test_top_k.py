"""Check block-max top-k search against brute-force pairwise scoring."""

from __future__ import annotations

import numpy as np
import pytest

from repo_pulse.llm import top_k
from repo_pulse.llm.top_k import BlockIndex, quantize, search_top_k
from repo_pulse.sources.tables import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import to_multiset


def make_edge_case_vectors() -> list[tuple]:
    coarse_vectors = np.random.default_rng(12).integers(-2, 3, (600, 4)) / 3
    invalid_vectors = [
        None,
        [None, 1.0],
        [float("nan")],
        [float("inf")],
        [-float("inf")],
    ]
    return [
        *enumerate(coarse_vectors.tolist()),
        *((700, vector) for vector in invalid_vectors),
        *[(750, [9.0, 0.0, 0.0, 0.0])] * 2,
        *(
            (800, []),
            (850, [1.0]),
            (850, [-1.0]),
            (901, [0.1] * 300),
            (None, [50.0] * 4),
        ),
    ]


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_vectors(), [(0, [1.0]), (1, [-1.0])], [(1, [1.0])], []],
    ids=lambda rows: len(rows),
)
def test_search_is_exact_with_ties_and_edge_cases(spark, rows):
    df = create_local_df(spark, rows, "vec_id long, embedding array<double>")
    vectors = quantize(df.selectExpr("*", "1 AS vector", "2 AS score", "3 AS rank"))
    actual = search_top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5, block_size=4)
    assert to_multiset(actual) == to_multiset(brute_force.top_k(rows, every=50, k=5))


def test_search_is_exact_over_many_segments_and_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "11"})
    vectors = quantize(
        create_local_df(
            spark, make_edge_case_vectors(), "vec_id long, embedding array<double>"
        )
    )
    actual = search_top_k(vectors, vectors.filter("vec_id % 25 = 0"), k=5, block_size=4)
    assert to_multiset(actual) == to_multiset(
        brute_force.top_k(make_edge_case_vectors(), every=25, k=5)
    )


def test_vector_packing_is_order_independent_for_task_retries(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    rows = [(i // 3, [i]) for i in range(30)]
    original_df, retried_df = (
        top_k._pack_vectors(
            create_local_df(
                spark, input_rows, "vec_id long, vector array<long>"
            ).coalesce(1)
        )
        for input_rows in (rows, rows[::-1])
    )
    assert original_df.collect() == retried_df.collect()


def test_prunes_segment_below_running_kth_score():
    ids = np.arange(1, 65)
    kth_scores = np.full(1, top_k.INT64_MIN)
    high_score_index, low_score_index = (
        BlockIndex(ids, ids[:, None] + offset, 16) for offset in (100, 0)
    )
    query = np.array([0]), np.array([[1]])
    assert high_score_index.search(*query, 2, kth_scores)["score"].tolist() == [
        164,
        163,
    ]
    assert low_score_index.search(*query, 2, kth_scores)["score"].tolist() == []
    assert (kth_scores.tolist(), low_score_index.blocks_scored) == ([163], 0)


def test_prunes_blocks_from_unrelated_topics():
    rng = np.random.default_rng(13)
    ids = np.arange(2048)
    weights = rng.integers(50, 100, (2048, 64)) * (
        np.arange(64) // 2 == ids[:, None] // 64
    )
    index = BlockIndex(ids, weights, block_size=16)
    actual = index.search(ids[::50], weights[::50], k=5)
    scores = np.where(ids[::50, None] == ids, -1, weights[::50] @ weights.T)
    assert (
        actual["vec_id"] == np.argsort(-scores, axis=1, kind="stable")[:, :5].ravel()
    ).all()
    assert index.blocks_scored < 0.1 * len(scores) * 128


def test_scores_are_exact_beyond_float64_precision_and_raise_on_int64_overflow():
    ids = np.arange(3)
    weights = np.array([[2**30 + 1], [2**30 + 3], [2**30 + 1]])
    actual = BlockIndex(ids, weights, 2).search(ids[:1], weights[:1], k=1)
    assert actual["score"].tolist() == [(2**30 + 1) * (2**30 + 3)]
    with pytest.raises(OverflowError):
        BlockIndex(ids, weights << 8, 2).search(ids[:1], weights[:1], k=1)
