"""Cross-document passage deduplication using prefix-partitioned suffix trees.

As in ERA (Mansour et al., VLDB 2011), the full word-level suffix tree is never materialized.
Prefixes are extended word by word until each matches few enough suffixes, then assigned to groups
that fit in memory. Each task builds the subtrees of one group top-down. An internal node at window
depth represents a duplicate, and its leaves are the occurrences. Deeper levels are not needed:
merging a document's adjacent occurrences yields its maximal duplicate passages.

Only suffixes in segments that may contain a duplicate are inserted. Words are compared by hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from repo_pulse.llm.arrays import (
    to_binary_array,
    changes,
    build_interval_mask,
    to_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    raw_bytes,
    runs,
)
from repo_pulse.llm.cluster import stored
from repo_pulse.llm.exchange import (
    PACKED_SCHEMA,
    compute_group_count,
    pack,
    build_records,
    reduce_group,
)
from repo_pulse.llm.stretches import (
    SPAN_DTYPE,
    Spans,
    find_candidate_windows,
    pack_spans,
    merge_spans_by_row,
)
from repo_pulse.llm.texts import (
    SLICE_BYTES,
    Words,
    hash_grams,
    is_space,
    join_by_row,
    map_texts,
    row_key,
    select_texts,
    estimate_total_words,
    get_window_starts,
)
from repo_pulse.operators.frames import union_all

# Prefixes matching a smaller share of all suffixes are never extended. This limits the broadcast
# table of extended prefixes to 2 / MIN_SHARE entries per prefix length.
MIN_SHARE = 2.0**-14


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, group_suffixes: int = 1 << 18, passes: int = 3
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``removed`` (maximal word spans) and ``text`` (the remaining
    words joined by single spaces) for each row. Words are split on ASCII whitespace.

    Null and empty texts have no words. Duplicates within a document or between rows with the same
    id are kept, and rows with a null id are excluded from matching. Long texts are never
    truncated. Other columns are ignored.

    Groups of about ``group_suffixes`` suffixes are processed over ``passes`` passes, so only one
    pass's suffixes are on disk at a time. Neither setting affects the result.
    """
    texts = select_texts(docs).select("*", row_key())
    segments = stored(
        _extract_candidate_segments(texts.filter("doc_id IS NOT NULL"), window),
        "stretches",
    )
    total_suffixes = segments.agg(F.sum("suffixes")).first()[0] or 0
    broadcast_plan = docs.sparkSession.sparkContext.broadcast(
        _plan_partitioning(segments, window, total_suffixes, group_suffixes)
    )
    spans_per_pass = [
        stored(
            _find_duplicate_spans(segments, broadcast_plan, pass_idx, passes),
            "later-copies",
        )
        for pass_idx in range(passes)
    ]
    texts_with_spans = join_by_row(
        texts, merge_spans_by_row(union_all(spans_per_pass)), "left"
    )
    schema = "doc_id long, n_words long, removed array<struct<start:long,end:long>>, text string"
    return map_texts(texts_with_spans, _remove_spans, schema)


def find_deepest_nodes(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a trie of ``paths`` (32-bit symbols) level by level, down to their full length.

    Returns the leaves under the last level's internal nodes, grouped by node, and their node ids.
    """
    leaves = np.arange(len(paths))
    nodes = np.zeros(len(paths), np.int64)
    for symbols in paths.T:
        edges = nodes << 32 | symbols[leaves]
        order = np.argsort(edges, kind="stable")
        is_branch_start = changes(edges[order])
        is_internal = ~(is_branch_start & np.roll(is_branch_start, -1))
        leaves = leaves[order[is_internal]]
        nodes = np.cumsum(is_branch_start[is_internal])
    return leaves, nodes


@dataclass(frozen=True)
class Partitioning:
    """Partitioning plan: prefixes too frequent for one group, each with its lowest reported id."""

    window: int
    capacity: int
    groups: int
    # Salting factor: spreads a prefix over several groups when even MIN_SHARE is too large for one.
    ways: int
    extended: np.ndarray
    early_doc_ids: np.ndarray

    def is_extended(self, prefixes: np.ndarray) -> np.ndarray:
        """Return a mask of the prefixes that must be extended by another word."""
        if not len(self.extended):
            return np.zeros(len(prefixes), bool)
        return (
            self.extended.take(np.searchsorted(self.extended, prefixes), mode="clip")
            == prefixes
        )


class Suffixes:
    """All suffixes of at least ``window`` words in a batch of segments."""

    def __init__(self, segments: pa.RecordBatch, window: int) -> None:
        data, offsets = raw_bytes(segments["text"])
        self.symbols = data.view(np.uint64)
        self.window = window
        self.at, counts = get_window_starts(offsets // 8, window)
        rows = lengths_to_segment_ids(counts)
        self.doc_ids = segments["doc_id"].to_numpy()[rows]
        self.row_keys = segments["row_key"].to_numpy()[rows]
        self.starts = concat_ranges(segments["start"].to_numpy(), counts)

    def prefixes(
        self, select_to_extend: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Hash each suffix's prefix, extended while ``select_to_extend(hashes, idx)`` selects it."""
        hashes = np.zeros(len(self.at), np.uint64)
        active_idx = np.arange(len(self.at))
        for length in range(self.window):
            next_hashes = mix64(
                hashes[active_idx] + self.symbols[self.at[active_idx] + length]
            )
            hashes[active_idx] = next_hashes
            active_idx = active_idx[select_to_extend(next_hashes, active_idx)]
        return hashes

    def leaves(self, mask: np.ndarray) -> np.ndarray:
        """Build leaf records for the selected suffixes, including their paths from the root.

        A path stores the low 32 bits of each word hash, followed by one symbol that hashes the
        high bits, so collisions between windows are no more likely than with full hashes.
        """
        leaves = build_records(
            _build_leaf_dtype(self.window),
            doc_id=self.doc_ids[mask],
            row_key=self.row_keys[mask],
            start=self.starts[mask],
        )
        positions = self.at[mask]
        low_bits = self.symbols.astype(np.uint32)
        leaves["path"][:, :-1] = sliding_window_view(low_bits, self.window)[positions]
        leaves["path"][:, -1] = hash_grams(self.symbols >> 32, self.window)[positions]
        return leaves


def _build_leaf_dtype(window: int) -> np.dtype:
    path_field = ("path", "<u4", (window + 1,))
    return np.dtype(
        [path_field, ("start", "<i4"), ("doc_id", "<i8"), ("row_key", "<i8")]
    )


def _extract_candidate_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return runs of candidate windows with their starting word index and word hashes (``text``)."""

    def hash_ngrams(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(column)
        return hash_grams(words.hashes(), size), words.offsets

    def extract_segments(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.of(batch["text"])
        rows, starts, ends = Spans.of(batch)
        counts = np.minimum(ends, words.counts[rows] - window + 1) - starts
        rows = rows[counts > 0]
        starts = starts[counts > 0]
        counts = counts[counts > 0]
        sizes = counts + window - 1
        symbols = words.hashes()[concat_ranges(words.offsets[rows] + starts, sizes)]
        doc_keys = batch.select(["doc_id", "row_key"]).take(rows)
        columns = [
            *doc_keys.columns,
            starts,
            counts,
            to_binary_array(symbols, lengths_to_offsets(sizes)),
        ]
        return pa.record_batch(
            columns, ["doc_id", "row_key", "start", "suffixes", "text"]
        )

    candidates = find_candidate_windows(
        texts, hash_ngrams, window, estimate_total_words(texts), SLICE_BYTES
    )
    schema = "doc_id long, row_key long, start long, suffixes long, text binary"
    return map_texts(
        texts.join(stored(candidates, "candidates"), "row_key"),
        extract_segments,
        schema,
    )


def _plan_partitioning(
    segments: DataFrame, window: int, total_suffixes: int, capacity: int
) -> Partitioning:
    """Find prefixes of any length that exceed a quarter of a group's capacity, in a single pass.

    Each batch reports prefixes whose local share exceeds half the threshold. Unreported counts
    across all batches cannot exceed the other half, so no frequent prefix is missed.
    """
    target_share = capacity / 4 / max(total_suffixes, 1)
    threshold = max(target_share, MIN_SHARE)

    def count_prefixes(batch: pa.RecordBatch) -> pa.RecordBatch:
        suffixes = Suffixes(batch, window)
        partial_counts = []

        def record_frequent(prefixes: np.ndarray, active_idx: np.ndarray) -> np.ndarray:
            order = np.argsort(prefixes)
            run_starts, counts = runs(prefixes[order])
            is_frequent = counts > threshold / 2 * len(suffixes.at)
            min_doc_ids = np.minimum.reduceat(
                suffixes.doc_ids[active_idx[order]], run_starts
            )
            columns = [
                prefixes[order[run_starts[is_frequent]]].view(np.int64),
                counts[is_frequent],
                min_doc_ids[is_frequent],
            ]
            partial_counts.append(
                pa.record_batch(columns, ["prefix", "suffixes", "doc_id"])
            )
            return order[np.repeat(is_frequent, counts)]

        suffixes.prefixes(record_frequent)
        return pa.concat_batches(partial_counts)

    frequent_prefixes = (
        map_texts(segments, count_prefixes, "prefix long, suffixes long, doc_id long")
        .groupBy("prefix")
        .agg(F.sum("suffixes").alias("suffixes"), F.min("doc_id").alias("doc_id"))
        .filter(col("suffixes") > threshold / 2 * total_suffixes)
        .toArrow()
    )
    prefix_hashes = frequent_prefixes["prefix"].to_numpy().view(np.uint64)
    order = np.argsort(prefix_hashes)
    salt_factor = round(threshold / target_share)
    num_groups = compute_group_count(total_suffixes, capacity)
    early_doc_ids = frequent_prefixes["doc_id"].to_numpy()[order]
    return Partitioning(
        window, capacity, num_groups, salt_factor, prefix_hashes[order], early_doc_ids
    )


def _find_duplicate_spans(
    segments: DataFrame,
    broadcast_plan: Broadcast[Partitioning],
    pass_idx: int,
    passes: int,
) -> DataFrame:
    """Return packed spans of the windows in this pass that also occur in an earlier document."""

    def build_spans(
        doc_ids: np.ndarray, row_keys: np.ndarray, starts: np.ndarray
    ) -> pa.RecordBatch:
        ends = starts + broadcast_plan.value.window
        spans = build_records(
            SPAN_DTYPE, doc_id=doc_ids, row_key=row_keys, start=starts, end=ends
        )
        return pack_spans(spans, broadcast_plan.value.groups)

    def partition_suffixes(batch: pa.RecordBatch) -> pa.RecordBatch:
        plan = broadcast_plan.value
        suffixes = Suffixes(batch, plan.window)
        prefixes = suffixes.prefixes(lambda hashes, _: plan.is_extended(hashes))
        salt = hash_grams(suffixes.symbols, plan.window)[suffixes.at] % plan.ways
        group_ids = (prefixes + salt) % plan.groups
        is_pending = group_ids % passes == pass_idx
        # A prefix that is still frequent at full length is itself a window-depth node. Resolve its
        # occurrences after the earliest reported document map-side, so hot keys don't skew a group.
        hot_idx = np.flatnonzero(is_pending & plan.is_extended(prefixes))
        early_doc_ids = plan.early_doc_ids[
            np.searchsorted(plan.extended, prefixes[hot_idx])
        ]
        duplicate_idx = hot_idx[suffixes.doc_ids[hot_idx] > early_doc_ids]
        is_pending[duplicate_idx] = False
        spans = build_spans(
            suffixes.doc_ids[duplicate_idx],
            suffixes.row_keys[duplicate_idx],
            suffixes.starts[duplicate_idx],
        )
        rows = pa.concat_batches(
            [spans, pack(group_ids[is_pending], suffixes.leaves(is_pending))]
        )
        return rows.append_column(
            "decided", pa.array(np.arange(len(rows)) < len(spans))
        )

    def deduplicate_leaves(leaves: np.ndarray) -> tuple[pa.RecordBatch, np.ndarray]:
        leaf_idx, nodes = find_deepest_nodes(leaves["path"])
        run_starts, counts = runs(nodes)
        doc_ids = leaves["doc_id"][leaf_idx]
        is_duplicate = np.zeros(len(leaves), bool)
        is_duplicate[leaf_idx] = doc_ids > np.repeat(
            np.minimum.reduceat(doc_ids, run_starts), counts
        )
        spans = build_spans(
            *(leaves[name][is_duplicate] for name in ("doc_id", "row_key", "start"))
        )
        return spans, leaves.compress(~is_duplicate)

    def process_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        if key[1].as_py():
            return (batch.drop_columns("decided") for batch in batches)
        return reduce_group(
            batches,
            _build_leaf_dtype(broadcast_plan.value.window),
            broadcast_plan.value.capacity,
            deduplicate_leaves,
        )

    packed = map_texts(
        segments, partition_suffixes, f"{PACKED_SCHEMA}, decided boolean"
    )
    return packed.groupBy("group", "decided").applyInArrow(process_group, PACKED_SCHEMA)


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.of(batch["text"])
    rows, starts, ends = spans = Spans.of(batch).union()
    keep_mask = ~build_interval_mask(
        words.offsets[rows] + starts, words.offsets[rows] + ends, len(words.starts)
    )
    word_bytes = to_binary_array(
        words.data[~is_space(words.data)], lengths_to_offsets(words.ends - words.starts)
    )
    words_by_text = to_list_array(
        word_bytes.filter(keep_mask), lengths_to_offsets(keep_mask)[words.offsets]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "removed": spans.to_column(len(batch)),
            "text": pc.binary_join(words_by_text, b" ").view(pa.string()),
        }
    )
