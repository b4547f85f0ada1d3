"""Exact top-k inner-product search using block-max pruning.

Implements Mallia, Suel and Tonellotto, "Faster learned sparse retrieval with block-max pruning"
(SIGIR 2024), extended to signed weights. Each vector component is a term, and a block is a range
of consecutive ids. A query's upper bound for a block is the sum of each term's maximum
contribution within that block. Blocks are scored from their forward index in descending order of
upper bound, until the bound drops below the k-th best score. Each task carries this threshold
across index segments. Pruning is most effective when vectors are sparse and vectors with adjacent
ids are similar.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, row_number

from repo_pulse.llm.arrays import (
    chunk_by_size,
    lengths_to_segment_ids,
    concat_ranges,
    runs,
)
from repo_pulse.llm.cluster import ship_package

# A task compares one index segment with one query batch at a time.
SEGMENT_ROWS = 4096
SEGMENT_VALUES = 1 << 20
QUERIES_PER_SCAN = 1024
INT64_MIN = np.iinfo(np.int64).min


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize ``embedding`` as ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    is_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('infinity'))"
    )
    return embeddings.filter(f"vec_id IS NOT NULL AND {is_finite}").selectExpr(
        "bigint(vec_id) AS vec_id",
        f"transform(embedding, x -> floor({scale} * double(x))) AS vector",
    )


def search_top_k(
    vectors: DataFrame, queries: DataFrame, k: int, block_size: int = 16
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top-k matches.

    Scores are inner products. Both inputs use the ``quantize`` output schema; extra columns are
    ignored. A query never matches its own id, and ties are broken by the smaller id. Short or
    empty vectors are zero-padded. Duplicate vector rows are separate candidates, duplicate
    queries are deduplicated, and different queries with the same id share one ranking. The
    result is empty if either input is empty. Fails if a score could overflow 64 bits.
    """
    if k < 1 or block_size < 1:
        raise ValueError("k and block_size must be positive")
    spark = vectors.sparkSession
    ship_package(spark)
    queries = queries.select("vec_id", "vector").distinct()
    num_query_groups = max(1, -(-queries.count() // SEGMENT_ROWS))
    num_lanes = spark.sparkContext.defaultParallelism

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_group, thresholds_by_batch = None, {}
        for batch in batches:
            for group, segment, query_batch in zip(
                *batch.select(["query_group", "segment", "queries"])
            ):
                if group != last_group:
                    last_group, thresholds_by_batch = group, {}
                index = BlockIndex(*_unpack_vectors(segment), block_size)
                ids, weights = _unpack_vectors(query_batch)
                thresholds = thresholds_by_batch.setdefault(
                    ids.tobytes(), np.full(len(ids), INT64_MIN)
                )
                for start in range(0, len(ids), QUERIES_PER_SCAN):
                    chunk = slice(start, start + QUERIES_PER_SCAN)
                    yield pa.record_batch(
                        index.search(ids[chunk], weights[chunk], k, thresholds[chunk])
                    )

    # Replicate both sides so each (segment, query batch) pair matches on exactly one join key.
    range_partitioned = vectors.select("vec_id", "vector").repartitionByRange(
        "vec_id", F.hash("vector")
    )
    segments = _pack_vectors(range_partitioned).selectExpr(
        "struct(ids, weights) AS segment",
        f"pmod(hash(ids), {num_lanes}) AS lane",
        f"explode(sequence(0, {num_query_groups - 1})) AS query_group",
    )
    query_batches = _pack_vectors(
        queries.repartition(num_query_groups, "vec_id")
    ).selectExpr(
        "struct(ids, weights) AS queries",
        f"explode(sequence(0, {num_lanes - 1})) AS lane",
        f"pmod(hash(ids), {num_query_groups}) AS query_group",
    )
    pairs = segments.join(query_batches.hint("merge"), ["lane", "query_group"])
    candidates = pairs.mapInArrow(
        search_partition, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class BlockIndex:
    """A forward index over one segment, with each block's maximum and minimum term weights."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray, block_size: int) -> None:
        self.ids, self.blocks_scored = ids, 0
        padded = np.pad(weights, ((0, -len(ids) % block_size), (0, 0)), mode="edge")
        self.forward = padded.reshape(-1, block_size, weights.shape[1])
        self.maxima, self.minima = self.forward.max(axis=1), self.forward.min(axis=1)

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        thresholds: np.ndarray | None = None,
    ) -> dict[str, np.ndarray]:
        """Return each query's top k. Queries run in lockstep, doubling the blocks per iteration.

        ``thresholds`` holds each query's k-th best score from other segments and is updated in
        place. Candidates that score below it are pruned.
        """
        num_blocks, block_size, num_terms = self.forward.shape
        queries = np.pad(
            queries[:, :num_terms], ((0, 0), (0, max(0, num_terms - queries.shape[1])))
        )
        queries = queries.astype(self._exact_type(queries))
        bounds = (
            np.maximum(queries, 0) @ self.maxima.T
            + np.minimum(queries, 0) @ self.minima.T
        )
        block_order = np.argsort(-bounds, axis=1)
        thresholds = (
            np.full(len(queries), INT64_MIN) if thresholds is None else thresholds
        )
        top_k = (np.empty(0, np.int64),) * 3
        active, num_scored = np.arange(len(queries)), 0
        while num_scored < num_blocks:
            # A block whose bound equals the threshold may still contain a tie with a smaller id.
            active = active[
                bounds[active, block_order[active, num_scored]] >= thresholds[active]
            ]
            if not len(active):
                break
            blocks = block_order[active, num_scored : 2 * num_scored + 1]
            scores = self._score(queries[active], blocks)
            row, col, offset = np.nonzero(scores >= thresholds[active, None, None])
            position = blocks[row, col] * block_size + offset
            vec_id = self.ids.take(position, mode="clip")
            is_valid = (position < len(self.ids)) & (vec_id != query_ids[active[row]])
            candidates = active[row], vec_id, scores[row, col, offset].astype(np.int64)
            top_k = _merge_top_k(
                [np.append(a, b[is_valid]) for a, b in zip(top_k, candidates)],
                k,
                thresholds,
            )
            num_scored += blocks.shape[1]
        return {"query_id": query_ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}

    def _score(self, queries: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Return scores indexed by (query, block, vector), reading each distinct block once."""
        block_ids = blocks.ravel()
        by_block = np.argsort(block_ids)
        scores = np.empty((len(block_ids), self.forward.shape[1]), queries.dtype)
        for start, count in zip(*runs(block_ids[by_block])):
            rows = by_block[start : start + count]
            scores[rows] = (
                queries[rows // blocks.shape[1]] @ self.forward[block_ids[rows[0]]].T
            )
        self.blocks_scored += len(block_ids)
        return scores.reshape(*blocks.shape, -1)

    def _exact_type(self, queries: np.ndarray) -> type:
        """Choose a lossless dtype. float64 is fastest, and exact while sums stay below 2**53."""
        max_abs_weights = np.abs(
            np.vstack([self.maxima, self.minima]).astype(float)
        ).max(axis=0)
        score_bound = (np.abs(queries.astype(float)) @ max_abs_weights).max()
        if score_bound >= 2.0**63:
            raise OverflowError(
                "inner products may not fit in 64 bits; use a smaller scale"
            )
        return np.float64 if score_bound < 2.0**52 else np.int64


def _merge_top_k(
    candidates: list[np.ndarray], k: int, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Keep each query's top-k (query, id, score), updating its threshold if it has k results."""
    query, vec_id, score = candidates
    order = np.lexsort((vec_id, -score, query))
    starts, counts = runs(query[order])
    kth_indices = order[starts[counts >= k] + k - 1]
    thresholds[query[kth_indices]] = score[kth_indices]
    top_indices = order[concat_ranges(starts, np.minimum(counts, k))]
    return query[top_indices], vec_id[top_indices], score[top_indices]


def _pack_vectors(vectors: DataFrame) -> DataFrame:
    """Pack consecutive vectors into rows of ids and a weight matrix, both as raw int64 bytes.

    The sort is a total order, so a task retried after executor loss produces identical rows. Each
    vector is then still covered exactly once across completed and pending join partitions.
    """

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["vector"]).to_numpy()
            row_cost = max(lengths.max(initial=0), SEGMENT_VALUES // SEGMENT_ROWS)
            for chunk in chunk_by_size(np.full(len(lengths), row_cost), SEGMENT_VALUES):
                sizes = lengths[chunk]
                matrix = np.zeros((len(sizes), sizes.max(initial=1)), np.int64)
                term_ids = concat_ranges(np.zeros_like(sizes), sizes)
                matrix[lengths_to_segment_ids(sizes), term_ids] = (
                    batch["vector"][chunk].flatten().to_numpy()
                )
                ids = batch["vec_id"][chunk].to_numpy().astype(np.int64)
                yield pa.record_batch(
                    {"ids": [ids.tobytes()], "weights": [matrix.tobytes()]}
                )

    sorted_vectors = vectors.sortWithinPartitions("vec_id", "vector")
    return sorted_vectors.mapInArrow(pack_partition, "ids binary, weights binary")


def _unpack_vectors(packed: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(packed["ids"].as_py(), np.int64)
    return ids, np.frombuffer(packed["weights"].as_py(), np.int64).reshape(len(ids), -1)
