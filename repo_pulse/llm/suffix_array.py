"""Exact substring deduplication using distributed prefix doubling.

As in Manber-Myers suffix array construction, the rank of a suffix's first 2h bytes is derived
from the ranks at positions i and i + h. Spark sorts these rank pairs, reranks them, and drops
suffixes that have become unique, until the ranked prefixes reach the minimum duplicate length.

Three optimizations keep the row count far below one row per byte:

* Only segments that may contain a duplicate are ranked, and identical segments are ranked once.
* Duplicate detection needs equality but not ordering, so a prefix's rank is its minimum position.
  Position and rank then increase together along a duplicate, so ranks can be run-length encoded.
* Initial ranks are computed directly from the first ``seed_bytes`` bytes of each suffix.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    md5,
    monotonically_increasing_id,
    shiftright,
    unhex,
    xxhash64,
)

from repo_pulse.llm.arrays import (
    to_binary_array,
    changes,
    build_interval_mask,
    distinct,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    raw_bytes,
    runs,
)
from repo_pulse.llm.cluster import stored
from repo_pulse.llm.exchange import rebatch_by_key
from repo_pulse.llm.stretches import MAX_WINDOW, Spans, find_candidate_windows, winnow
from repo_pulse.llm.texts import (
    hash_byte_grams,
    join_by_row,
    map_texts,
    row_key,
    select_texts,
    count_total_bytes,
    get_window_starts,
)

SLICE_BYTES = 1 << 20
# A position packs a segment id in the high bits and an offset in this many low bits.
OFFSET_BITS = (2 * MAX_WINDOW - 1).bit_length()
# Runs are split at multiples of 2**8 ranks to bound the number of distinct overlapping runs.
BLOCK_BITS = 8
RANKED_SCHEMA = "skip long, run_length long, new_rank long"


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    seed_bytes: int = 50,
    bucket_rows: int = 16_384,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    Returns ``doc_id``, ``n_bytes``, ``removed`` (maximal spans) and ``kept`` for each row. ``kept``
    is binary because a span may end mid-character. All occurrences are removed, including those
    that overlap or share a document. Matches never cross document boundaries.

    Nothing is removed from null, empty or short texts. Ids do not affect matching and may be null
    or non-unique; duplicate rows count as duplicate text. Long texts are ranked in overlapping
    chunks. Other columns are ignored. ``seed_bytes`` and ``bucket_rows`` only affect performance.
    """
    texts = select_texts(docs).select("*", row_key())
    segments = stored(_extract_candidate_segments(texts, min_bytes), "stretches")
    segment_counts = segments.groupBy("digest", "text").agg(count("*").alias("copies"))
    # Shrink the generated id's per-partition row number from 33 to 26 bits to fit the offset.
    segment_id_expr = (
        "shiftleft(shiftright(serial, 33), 26) + serial % shiftleft(1L, 33) AS stretch"
    )
    with_ids = segment_counts.withColumn("serial", monotonically_increasing_id())
    unique_segments = stored(
        with_ids.selectExpr(*segment_counts.columns, segment_id_expr),
        "unique-stretches",
    )

    prefix_length = min(seed_bytes, min_bytes)
    ranks = _compute_seed_ranks(unique_segments, prefix_length, bucket_rows)
    while prefix_length < min_bytes:
        offset = min(prefix_length, min_bytes - prefix_length)
        pairs = stored(_build_rank_pairs(ranks, offset), "rank-pairs")
        ranks = _rerank(pairs)
        prefix_length = prefix_length + offset
        if pairs.isEmpty():
            break

    duplicates = ranks.selectExpr(
        f"shiftright(position, {OFFSET_BITS}) AS stretch",
        f"position % {1 << OFFSET_BITS} AS skip",
        f"length + {min_bytes - 1} AS size",
    ).union(
        unique_segments.filter("copies > 1").selectExpr("stretch", "0L", "length(text)")
    )
    spans = (
        duplicates.join(unique_segments.select("stretch", "digest"), "stretch")
        .join(segments.drop("text"), "digest")
        .groupBy("doc_id", "row_key")
        .agg(
            expr(
                "collect_set(struct(start + skip AS start, start + skip + size AS end)) AS s"
            )
        )
        .selectExpr("doc_id", "row_key", "s.start AS starts", "s.end AS ends")
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    return map_texts(
        join_by_row(texts, stored(spans, "repeats"), "left"), _remove_spans, schema
    )


def _extract_candidate_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return the ``start`` and ``text`` of size-bounded segments covering the candidate windows."""

    def hash_ngrams(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = raw_bytes(column)
        return hash_byte_grams(data, size), offsets

    def extract_segments(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = raw_bytes(batch["text"])
        rows, starts, ends = Spans.of(batch)
        ends = np.minimum(ends, np.diff(offsets)[rows] - window + 1)
        chunk_counts = np.maximum(-((starts - ends) // MAX_WINDOW), 0)
        span_idx = lengths_to_segment_ids(chunk_counts)
        starts = starts[span_idx] + MAX_WINDOW * concat_ranges(
            np.zeros_like(chunk_counts), chunk_counts
        )
        sizes = np.minimum(ends[span_idx] - starts, MAX_WINDOW) + window - 1
        text = _extract_substrings(data, offsets[rows[span_idx]] + starts, sizes)
        doc_keys = batch.select(["doc_id", "row_key"]).take(rows[span_idx])
        return doc_keys.append_column("start", pa.array(starts)).append_column(
            "text", text
        )

    candidates = find_candidate_windows(
        texts, hash_ngrams, window, count_total_bytes(texts), SLICE_BYTES
    )
    texts_with_spans = texts.join(stored(candidates, "candidates"), "row_key")
    segments = map_texts(
        texts_with_spans,
        extract_segments,
        "doc_id long, row_key long, start long, text binary",
    )
    return segments.withColumn("digest", unhex(md5("text")))


def _compute_seed_ranks(
    segments: DataFrame, seed_bytes: int, bucket_rows: int
) -> DataFrame:
    """Return runs (``position``, ``length``, ``rank``) of suffixes with a duplicate seed prefix.

    Winnowing selects the same n-gram for equal seeds, so they are shuffled to the same bucket.
    Adjacent suffixes in a bucket are shuffled together as a single text snippet.
    """
    gram_size = -(-seed_bytes // 3)

    def split_into_snippets(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = raw_bytes(batch["text"])
        (rows, starts, ends), fingerprints = winnow(
            hash_byte_grams(data, gram_size), offsets, gram_size, seed_bytes
        )
        return pa.record_batch(
            {
                "bucket": fingerprints.view(np.int64),
                "text": _extract_substrings(
                    data, offsets[rows] + starts, ends - starts + seed_bytes - 1
                ),
                "position": batch["stretch"].to_numpy()[rows] << OFFSET_BITS | starts,
            }
        )

    def rank_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket"):
            data, offsets = raw_bytes(batch["text"])
            starts, counts = get_window_starts(offsets, seed_bytes)
            rows = lengths_to_segment_ids(counts)
            seed_hashes = hash_byte_grams(data, seed_bytes)[starts]
            seed_offsets = starts - offsets[rows]
            yield _rank_cells(
                batch,
                ["bucket", "snippet"],
                Spans(rows, seed_offsets, seed_offsets + 1),
                seed_hashes,
            )

    schema = "bucket long, text binary, position long"
    snippets = map_texts(
        segments.select("stretch", "text"), split_into_snippets, schema, SLICE_BYTES
    )
    snippet_hash = xxhash64("text").alias("snippet")
    unique_snippets = stored(
        _deduplicate_runs(snippets, "bucket", "text"), "snippets"
    ).select("*", snippet_hash)
    bucket_sizes = unique_snippets.groupBy("bucket").count()
    oversized_buckets = stored(
        bucket_sizes.filter(col("count") > bucket_rows).select("bucket"), "crowded"
    )
    ranked = (
        unique_snippets.join(oversized_buckets, "bucket", "anti")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(rank_partition, f"bucket long, snippet long, {RANKED_SCHEMA}")
        .union(
            _rank_oversized_buckets(
                unique_snippets.join(oversized_buckets, "bucket", "semi"), seed_bytes
            )
        )
    )
    return _apply_new_ranks(
        snippets.select("bucket", snippet_hash, "position"), ranked, "bucket", "snippet"
    )


def _rank_oversized_buckets(unique_snippets: DataFrame, seed_bytes: int) -> DataFrame:
    """Rank buckets that are too large for a single task by exploding them to one row per seed."""
    seeds = unique_snippets.selectExpr(
        "*", f"explode(sequence(0L, length(text) - {seed_bytes})) AS skip"
    )
    seeds = seeds.withColumn(
        "seed", expr(f"substring(text, skip + 1, {seed_bytes})")
    ).drop("text")
    seed_stats = seeds.groupBy("seed").agg(
        expr("min(least + skip) AS new_rank"), F.sum("copies").alias("total")
    )
    ranked = seeds.join(seed_stats.filter("total > 1").hint("rebalance"), "seed")
    return ranked.selectExpr(
        "bucket", "snippet", "skip", "1L AS run_length", "new_rank"
    )


def _build_rank_pairs(ranks: DataFrame, offset: int) -> DataFrame:
    """Return runs of non-unique ranks at i and i + ``offset``, as ``rank`` and ``rank + gap``."""

    def pair_ranks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "stretch"):
            start, length, rank = (column.to_numpy() for column in batch.columns[:3])
            (_, start, end), rank = _merge_adjacent_runs(
                Spans(0 * start, start, start + length), rank
            )
            boundaries = distinct(
                np.concatenate([start, end, start - offset, end - offset])
            )
            pos, size = boundaries[:-1], np.diff(boundaries)
            left_idx, right_idx = (
                np.searchsorted(start, pos + shift, "right") - 1
                for shift in (0, offset)
            )
            has_pair = (
                (left_idx >= 0)
                & (pos < end[left_idx])
                & (pos + offset < end[right_idx])
            )
            pos, size, left_idx, right_idx = (
                pos[has_pair],
                size[has_pair],
                left_idx[has_pair],
                right_idx[has_pair],
            )
            left_rank = rank[left_idx] + pos - start[left_idx]
            right_rank = rank[right_idx] + pos + offset - start[right_idx]

            block_counts = (
                ((left_rank + size - 1) >> BLOCK_BITS) - (left_rank >> BLOCK_BITS) + 1
            )
            run_idx = lengths_to_segment_ids(block_counts)
            block = concat_ranges(left_rank >> BLOCK_BITS, block_counts)
            low = np.maximum(left_rank[run_idx], block << BLOCK_BITS)
            high = np.minimum((left_rank + size)[run_idx], (block + 1) << BLOCK_BITS)
            columns = [
                (pos - left_rank)[run_idx] + low,
                high - low,
                low,
                (right_rank - left_rank)[run_idx],
            ]
            yield pa.record_batch(columns, ["position", "length", "rank", "gap"])

    return (
        ranks.withColumn("stretch", shiftright("position", OFFSET_BITS))
        .repartition("stretch")
        .sortWithinPartitions("position")
        .mapInArrow(pair_ranks, "position long, length long, rank long, gap long")
    )


def _rerank(pairs: DataFrame) -> DataFrame:
    """Sort and rerank runs of rank pairs. Pairs are equal where runs with the same gap overlap."""
    keys = ["gap", "rank", "length"]

    def rank_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "block", "gap"):
            block, gap, left_rank, length = (
                batch[name].to_numpy() for name in ["block", *keys]
            )
            starts = left_rank + (
                (np.cumsum(changes(block, gap)) - block) << BLOCK_BITS
            )
            boundaries = distinct(np.concatenate([starts, starts + length]))
            first_cell = np.searchsorted(boundaries, starts)
            counts = np.searchsorted(boundaries, starts + length) - first_cell
            rows = lengths_to_segment_ids(counts)
            cell_ids = concat_ranges(first_cell, counts)
            cells = Spans(
                rows,
                boundaries[cell_ids] - starts[rows],
                boundaries[cell_ids + 1] - starts[rows],
            )
            yield _rank_cells(batch, keys, cells, cell_ids)

    ranked = (
        _deduplicate_runs(pairs, *keys)
        .withColumn("block", shiftright("rank", BLOCK_BITS))
        .repartition("block", "gap")
        .sortWithinPartitions("block", "gap")
        .mapInArrow(
            rank_partition, f"gap long, rank long, length long, {RANKED_SCHEMA}"
        )
    )
    return _apply_new_ranks(pairs, ranked, *keys)


def _deduplicate_runs(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate runs by ``keys``, so a passage shared by many documents is ranked only once."""
    return df.groupBy(*keys).agg(
        F.min("position").alias("least"), count("*").alias("copies")
    )


def _apply_new_ranks(df: DataFrame, ranked: DataFrame, *join_keys: str) -> DataFrame:
    return df.join(ranked, list(join_keys)).selectExpr(
        "position + skip AS position", "run_length AS length", "new_rank AS rank"
    )


def _rank_cells(
    unique_runs: pa.RecordBatch, keys: list[str], cells: Spans, content_ids: np.ndarray
) -> pa.RecordBatch:
    """Rank the cells (subranges) of ``unique_runs`` by content, dropping those that occur once."""
    order = np.argsort(content_ids)
    group_starts, counts = runs(content_ids[order])
    positions = unique_runs["least"].to_numpy()[cells.rows] + cells.starts
    ranks = np.empty_like(positions)
    is_duplicate = unique_runs["copies"].to_numpy()[cells.rows] > 1
    ranks[order] = np.repeat(
        np.minimum.reduceat(positions[order], group_starts), counts
    )
    is_duplicate[order[np.repeat(counts > 1, counts)]] = True
    duplicate_cells = Spans(*(column[is_duplicate] for column in cells))
    (rows, starts, ends), ranks = _merge_adjacent_runs(
        duplicate_cells, ranks[is_duplicate]
    )
    columns = [
        *unique_runs.select(keys).take(rows).columns,
        starts,
        ends - starts,
        ranks,
    ]
    return pa.record_batch(columns, [*keys, "skip", "run_length", "new_rank"])


def _merge_adjacent_runs(spans: Spans, ranks: np.ndarray) -> tuple[Spans, np.ndarray]:
    """Merge adjacent runs that are contiguous in both position and rank."""
    is_first = changes(spans.rows, ranks - spans.starts)
    is_first[1:] |= spans.starts[1:] != spans.ends[:-1]
    is_last = np.roll(is_first, -1)
    return (
        Spans(spans.rows[is_first], spans.starts[is_first], spans.ends[is_last]),
        ranks[is_first],
    )


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.BinaryArray:
    return to_binary_array(
        data[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)
    )


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = raw_bytes(batch["text"])
    rows, starts, ends = spans = Spans.of(batch).union()
    remove_mask = build_interval_mask(
        offsets[rows] + starts, offsets[rows] + ends, len(data)
    )
    cumulative_removed = lengths_to_offsets(ends - starts)[
        np.searchsorted(rows, np.arange(len(offsets)))
    ]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": spans.to_column(len(batch)),
            "kept": to_binary_array(data[~remove_mask], offsets - cumulative_removed),
        }
    )
