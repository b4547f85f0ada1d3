"""Pack documents into training sequences with the minimum bin slack heuristic.

Follows Gupta and Ho (1999), with Fleszar and Hindi's rule of opening each bin with the longest
remaining piece. Pieces of equal length are interchangeable, so one plan for the whole corpus is
built from the length histogram, whose size depends only on the capacity. Spark then ranks the
pieces within each length and joins them to their slots in the plan.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    monotonically_increasing_id,
    row_number,
    shiftright,
    sort_array,
    struct,
)

from repo_pulse.llm.arrays import to_binary_array, lengths_to_segment_ids, concat_ranges
from repo_pulse.llm.cluster import stored
from repo_pulse.llm.texts import map_texts, select_texts
from repo_pulse.llm.tokenizing import (
    TOKENIZER_SLICE_BYTES,
    encoder_for,
    broadcast_tokenizer,
)
from repo_pulse.sources.tables import create_local_df

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids")
SLOT_SCHEMA = (
    "length long, first_rank long, end_rank long, first_sequence long, offset long"
)
# monotonically_increasing_id stores the partition id above this many low bits.
ROW_NUMBER_BITS = 33


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenise documents and pack all their tokens into sequences of at most ``capacity``.

    Each document becomes its token ids followed by ``end_id``. Only documents longer than
    ``capacity`` are split, and only their first piece may be partial. Returns one row per piece:
    ``doc_id``, ``piece``, ``start`` in the document, ``length``, ``ids`` (little-endian 32-bit),
    ``sequence_id`` and ``offset`` in the sequence. Pieces in a sequence are contiguous.

    A null or empty text yields a one-token piece. Rows with null or duplicate ids are all packed,
    extra columns are ignored, and empty input gives empty output. Sequence ids and the slot
    assignment among equal-length pieces depend on how the input is partitioned.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    pieces = _split_into_pieces(docs, tokenizer_file, end_id, capacity)
    pieces = stored(
        pieces.withColumn("serial", monotonically_increasing_id()), "pieces"
    )
    partial_pieces = pieces.filter(col("length") < capacity)
    plan = plan_bins(dict(partial_pieces.groupBy("length").count().collect()), capacity)
    slots = create_local_df(docs.sparkSession, list(_iter_slots(plan)), SLOT_SCHEMA)
    packed_pieces = (
        _rank_within_length(partial_pieces)
        .join(broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            *PIECE_COLUMNS,
            "first_sequence + rank - first_rank AS sequence_id",
            "offset",
        )
    )
    bin_count = sum(repeats for _, repeats in plan)
    full_pieces = pieces.filter(col("length") == capacity)
    return packed_pieces.union(
        full_pieces.selectExpr(*PIECE_COLUMNS, f"serial + {bin_count}", "0L")
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Group ``pack_documents`` output by sequence into ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
        )
    )


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Return a packing plan of (length pattern, bin count) pairs that covers all pieces.

    Each pattern is repeated while enough pieces remain. That at least halves the remaining count
    of one length, so there are at most ``capacity * 64`` patterns for any number of pieces.
    """
    remaining, plan = +Counter(histogram), []
    lengths = sorted(remaining)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        pattern = [longest, *solve_subset_sum(lengths, remaining, capacity - longest)]
        remaining[longest] += 1
        pattern_counts = Counter(pattern)
        repeats = min(
            remaining[length] // count for length, count in pattern_counts.items()
        )
        for length, count in pattern_counts.items():
            remaining[length] -= repeats * count
            if not remaining[length]:
                lengths.remove(length)
        plan.append((pattern, repeats))
    return plan


def solve_subset_sum(
    lengths: list[int], counts: Mapping[int, int], capacity: int
) -> list[int]:
    """Return the available lengths with the largest sum within ``capacity`` (bitset subset sum).

    ``lengths`` must be ascending. Longer ones are tried first to save short pieces for later gaps.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length in reversed(lengths[: bisect_right(lengths, capacity)]):
        for _ in range(min(counts[length], capacity // length)):
            steps.append((length, reachable))
            reachable |= (reachable << length) & capacity_mask
        if reachable >> capacity:
            break
    total, selected = reachable.bit_length() - 1, []
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected.append(length)
            total -= length
    return selected[::-1]


def _split_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def tokenize_and_split(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = encoder_for(tokenizer_broadcast.value).encode(
            batch["text"], end_id
        )
        token_counts = np.diff(offsets)
        piece_counts = -(-token_counts // capacity)
        doc_idx = lengths_to_segment_ids(piece_counts)
        piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        end = token_counts[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
        start = np.maximum(end - capacity, 0)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": start,
                "length": end - start,
                "ids": to_binary_array(
                    ids, np.append(offsets[doc_idx] + start, len(ids))
                ),
            }
        )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_texts(
        select_texts(docs), tokenize_and_split, schema, TOKENIZER_SLICE_BYTES
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Rank the pieces of each length from 0. Windows are split by input partition to limit skew."""
    pieces = pieces.withColumn("part", shiftright("serial", ROW_NUMBER_BITS))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - col("count")
    rank_offsets = (
        pieces.groupBy("length", "part").count().withColumn("base", preceding_count)
    )
    local_rank = (
        row_number().over(Window.partitionBy("length", "part").orderBy("serial")) - 1
    )
    return pieces.join(rank_offsets, ["length", "part"]).withColumn(
        "rank", col("base") + local_rank
    )


def _iter_slots(
    plan: list[tuple[list[int], int]],
) -> Iterator[tuple[int, int, int, int, int]]:
    next_rank, sequence_id = Counter(), 0
    for pattern, repeats in plan:
        offset = 0
        for length in pattern:
            yield length, next_rank[length], next_rank[
                length
            ] + repeats, sequence_id, offset
            next_rank[length] += repeats
            offset += length
        sequence_id += repeats
