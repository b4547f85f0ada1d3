"""Prefilter a corpus to the spans that may contain a long duplicate, with no false negatives.

Each window selects its minimum-hash n-gram (winnowing: Schleimer, Wilkerson and Aiken, SIGMOD
2003). Identical windows select the same n-gram, so a window is unique if its n-gram is selected
nowhere else. Adjacent windows usually select the same n-gram and share one record.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from repo_pulse.llm.arrays import (
    changes,
    to_list_array,
    flatten_list_column,
    merged,
    runs,
)
from repo_pulse.llm.exchange import (
    PACKED_SCHEMA,
    compute_group_count,
    pack,
    build_records,
    find_duplicate_records,
    unpack,
)
from repo_pulse.llm.texts import MAX_POLYNOMIAL_LENGTH

ANCHOR_DTYPE = np.dtype(
    [("fingerprint", "<u4"), ("start", "<i4"), ("count", "<u2"), ("row_key", "<i8")]
)
SPAN_DTYPE = np.dtype(
    [("start", "<i4"), ("end", "<i4"), ("doc_id", "<i8"), ("row_key", "<i8")]
)
MAX_WINDOW = 8192
LOW_32_MASK = (1 << 32) - 1

# Maps (texts, n-gram size) to (n-gram hash at each symbol position, text offsets).
GramHasher = Callable[[pa.Array, int], tuple[np.ndarray, np.ndarray]]


class Spans(NamedTuple):
    """Half-open intervals ``[start, end)``, each associated with a row of a batch."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Spans:
        """Build spans from the ``starts`` and ``ends`` list columns."""
        starts, rows = flatten_list_column(batch["starts"])
        return cls(rows, starts, flatten_list_column(batch["ends"])[0])

    def union(self) -> Spans:
        """Sort by row and start, and merge overlapping or adjacent spans within each row."""
        starts = self.rows << 32 | self.starts
        ends = self.rows << 32 | self.ends
        order = np.argsort(starts)
        starts, ends = merged(starts[order], ends[order])
        return Spans(starts >> 32, starts & LOW_32_MASK, ends & LOW_32_MASK)

    def to_column(self, row_count: int) -> pa.ListArray:
        """Return a list of ``(start, end)`` structs per row. The spans must already be sorted."""
        pairs = pa.StructArray.from_arrays([self.starts, self.ends], ["start", "end"])
        return to_list_array(
            pairs, np.searchsorted(self.rows, np.arange(row_count + 1))
        )


def winnow(
    gram_hashes: np.ndarray, offsets: np.ndarray, gram_size: int, window_size: int
) -> tuple[Spans, np.ndarray]:
    """Return each text's ranges of window starts that select the same n-gram, and its hash."""
    minima = gram_hashes >> 32 << 32 | np.arange(len(gram_hashes), dtype=np.uint64)
    grams_per_window = window_size - gram_size + 1
    covered = 1
    while covered < grams_per_window:
        step = min(covered, grams_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    is_boundary = changes(minima)
    splits = np.concatenate([offsets, offsets - window_size + 1])
    is_boundary[splits[(splits >= 0) & (splits < len(minima))]] = True
    starts = np.flatnonzero(is_boundary)
    ends = starts + np.diff(starts, append=len(minima))
    rows = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + window_size <= offsets[rows + 1]
    rows = rows[in_bounds]
    starts = starts[in_bounds]
    ends = ends[in_bounds]
    min_hashes = gram_hashes[minima[starts] & LOW_32_MASK]
    # Remix the upper bits: they are biased low in a minimum hash, which would skew group sizes.
    return (
        Spans(rows, starts - offsets[rows], ends - offsets[rows]),
        min_hashes ^ min_hashes << 32,
    )


def find_candidate_windows(
    texts: DataFrame,
    gram_hasher: GramHasher,
    window_size: int,
    total_symbols: int,
    slice_bytes: int,
) -> DataFrame:
    """Return ranges (``row_key``, ``starts``, ``ends``) covering every duplicate window's start.

    ``total_symbols`` is the approximate corpus length, used only to choose the number of groups.
    """
    if not 1 <= window_size <= MAX_WINDOW:
        raise ValueError(f"a window must be 1 to {MAX_WINDOW} long")
    gram_size = min(round(0.6 * window_size), MAX_POLYNOMIAL_LENGTH)
    estimated_anchors = 2 * total_symbols // (window_size - gram_size + 2)

    def extract_anchors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        (rows, starts, ends), hashes = winnow(
            *gram_hasher(batch["text"], gram_size), gram_size, window_size
        )
        row_keys = batch["row_key"].to_numpy()[rows]
        return hashes, build_records(
            ANCHOR_DTYPE, row_key=row_keys, start=starts, count=ends - starts
        )

    def pack_duplicate_spans(duplicates: np.ndarray) -> pa.RecordBatch:
        start = duplicates["start"]
        end = duplicates["start"] + duplicates["count"]
        spans = build_records(
            SPAN_DTYPE, row_key=duplicates["row_key"], start=start, end=end
        )
        return pack_spans(spans, compute_group_count(estimated_anchors))

    packed_df = find_duplicate_records(
        texts,
        extract_anchors,
        ANCHOR_DTYPE,
        estimated_anchors,
        pack_duplicate_spans,
        PACKED_SCHEMA,
        slice_bytes,
    )
    return merge_spans_by_row(packed_df).drop("doc_id")


def pack_spans(spans: np.ndarray, num_groups: int) -> pa.RecordBatch:
    """Merge overlapping or adjacent ``SPAN_DTYPE`` records and pack them for ``merge_spans_by_row``."""
    spans = _union_spans(spans)
    return pack(spans["row_key"] % num_groups, spans)


def merge_spans_by_row(packed_spans: DataFrame) -> DataFrame:
    """Return sorted, disjoint spans per row as ``doc_id``, ``row_key``, ``starts`` and ``ends``."""

    def merge_group(group: pa.Table) -> pa.Table:
        spans = _union_spans(unpack(group, SPAN_DTYPE))
        run_starts, _ = runs(spans["row_key"], spans["doc_id"])
        offsets = np.append(run_starts, len(spans))
        return pa.table(
            {
                "doc_id": spans["doc_id"][run_starts],
                "row_key": spans["row_key"][run_starts],
                "starts": to_list_array(spans["start"], offsets),
                "ends": to_list_array(spans["end"], offsets),
            }
        )

    schema = "doc_id long, row_key long, starts array<int>, ends array<int>"
    return packed_spans.groupBy("group").applyInArrow(merge_group, schema)


def _union_spans(spans: np.ndarray) -> np.ndarray:
    order = np.argsort(spans["row_key"])
    row_keys = spans["row_key"][order]
    doc_ids = spans["doc_id"][order]
    if (changes(row_keys) != changes(row_keys, doc_ids)).any():  # Row key collision.
        order = np.lexsort((spans["doc_id"], spans["row_key"]))
        doc_ids = spans["doc_id"][order]
    is_first = changes(row_keys, doc_ids)
    indexed_spans = Spans(
        np.cumsum(is_first) - 1, spans["start"][order], spans["end"][order]
    )
    rows, starts, ends = indexed_spans.union()
    return build_records(
        SPAN_DTYPE,
        row_key=row_keys[is_first][rows],
        doc_id=doc_ids[is_first][rows],
        start=starts,
        end=ends,
    )
