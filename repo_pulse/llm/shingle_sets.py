"""Build hashed word shingle sets for documents and order them by frequency for prefix filtering."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, xxhash64

from repo_pulse.llm.arrays import (
    to_binary_array,
    changes,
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
    find_duplicate_records,
    unpack,
)
from repo_pulse.llm.texts import Words, hash_grams, map_texts, estimate_total_words

OCCURRENCE_DTYPE = np.dtype([("fingerprint", "<u4"), ("row_key", "<i8")])
REPEAT_COUNT_DTYPE = np.dtype([("row_key", "<i8"), ("repeated", "<i4")])
FREQUENCY_DTYPE = np.dtype([("shingle", "<i8"), ("sets", "<i8"), ("shard", "<i4")])
SHARD_SHINGLES = 1 << 19


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words = Words.of(pc.ascii_lower(texts))
    hashes, word_counts = words.hashes(), words.counts
    sizes = np.maximum(word_counts - shingle_size + 1, np.minimum(word_counts, 1))
    offsets = lengths_to_offsets(sizes)
    shingles = hash_grams(np.pad(hashes, (0, shingle_size)), shingle_size)[
        concat_ranges(words.offsets[:-1], sizes)
    ]
    for word_count in set(
        word_counts[(word_counts > 0) & (word_counts < shingle_size)]
    ):
        short_rows = np.flatnonzero(word_counts == word_count)
        short_hashes = hashes[
            concat_ranges(words.offsets[short_rows], word_counts[short_rows])
        ]
        shingles[offsets[short_rows]] = hash_grams(short_hashes, word_count)[
            ::word_count
        ]
    shingles = shingles.view(np.int64)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = changes(shingles, lengths_to_segment_ids(sizes))
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def document_sets(texts: DataFrame, shingle_size: int, threshold_pct: int) -> DataFrame:
    """Return each row's ``doc_id``, ``row_key``, ``n_shingles``, set ``digest`` and ``shingles``.

    ``shingles`` is null if fewer than ``threshold_pct`` percent of them occur in other rows, since
    the row then cannot match another. This prunes most rows and only requires fingerprints.
    """
    total_words = estimate_total_words(texts)

    def extract_occurrences(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        shingles, offsets = compute_shingle_sets(batch["text"], shingle_size)
        row_keys = np.repeat(batch["row_key"].to_numpy(), np.diff(offsets))
        return shingles.view(np.uint64), build_records(
            OCCURRENCE_DTYPE, row_key=row_keys
        )

    def count_duplicates(duplicates: np.ndarray) -> pa.RecordBatch:
        row_keys = np.sort(duplicates["row_key"])
        run_starts, counts = runs(row_keys)
        repeat_counts = build_records(
            REPEAT_COUNT_DTYPE, row_key=row_keys[run_starts], repeated=counts
        )
        return pack(
            repeat_counts["row_key"] % compute_group_count(total_words), repeat_counts
        )

    def sum_counts(group: pa.Table) -> pa.Table:
        repeat_counts = unpack(group, REPEAT_COUNT_DTYPE)
        table = pa.table(
            {name: repeat_counts[name] for name in REPEAT_COUNT_DTYPE.names}
        )
        totals = table.group_by("row_key", use_threads=False).aggregate(
            [("repeated", "sum")]
        )
        return totals.rename_columns({"repeated_sum": "repeated"})

    def build_sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, offsets = compute_shingle_sets(batch["text"], shingle_size)
        sets = to_binary_array(shingles, offsets)
        sizes = np.diff(offsets)
        is_candidate = (
            100 * batch["repeated"].fill_null(-1).to_numpy() >= threshold_pct * sizes
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "row_key": batch["row_key"],
                "n_shingles": sizes,
                "digest": [
                    xxhash.xxh3_128_digest(set_bytes) for set_bytes in sets.to_pylist()
                ],
                "shingles": pc.if_else(is_candidate, sets, None),
            }
        )

    grouped = find_duplicate_records(
        texts,
        extract_occurrences,
        OCCURRENCE_DTYPE,
        total_words,
        count_duplicates,
        PACKED_SCHEMA,
    ).groupBy("group")
    counts_df = stored(
        grouped.applyInArrow(sum_counts, "row_key long, repeated long"), "repeated"
    )
    schema = (
        "doc_id long, row_key long, n_shingles long, digest binary, shingles binary"
    )
    return map_texts(texts.join(counts_df, "row_key", "left"), build_sets, schema)


def with_prefixes(sets: DataFrame, threshold_pct: int, min_overlap: int) -> DataFrame:
    """Build each distinct set's ``prefix`` by ranking its ``shingles`` by ascending set frequency.

    Matching sets share at least ``min_overlap`` prefix shingles, or their whole intersection if
    smaller. ``frequencies`` is aligned with the prefix. Shingles unique to one set are dropped,
    as are sets left with too few to match. ``least`` and ``greatest`` are two min-hashes.
    """
    num_shards = compute_group_count(
        sets.agg(F.sum("n_shingles")).first()[0] or 0, SHARD_SHINGLES
    )
    passthrough_cols = ["set_id", "n_shingles", "copies"]

    def count_shingles(shard: pa.Table) -> pa.Table:
        shingles = np.sort(_unpack_shingles(shard)[0])
        run_starts, counts = runs(shingles)
        freq_records = build_records(
            FREQUENCY_DTYPE, shingle=shingles[run_starts], sets=counts
        )
        freq_records["shard"] = shard["shard"][0].as_py()
        return pa.table(pack(freq_records["shingle"] % num_shards, freq_records))

    def sum_frequencies(group: pa.Table) -> pa.Table:
        freq_records = unpack(group, FREQUENCY_DTYPE)
        freq_records = freq_records.take(np.argsort(freq_records["shingle"]))
        run_starts, counts = runs(freq_records["shingle"])
        freq_records["sets"] = np.repeat(
            np.add.reduceat(freq_records["sets"], run_starts), counts
        )
        freq_records = freq_records.compress(freq_records["sets"] > 1)
        return pa.table(pack(freq_records["shard"], freq_records))

    def build_prefixes(shard: pa.Table, totals: pa.Table) -> pa.Table:
        shingles, rows = _unpack_shingles(shard)
        frequencies = _look_up_frequencies(shingles, unpack(totals, FREQUENCY_DTYPE))
        counts = np.bincount(rows[frequencies > 1], minlength=len(shard))
        min_shared = -(-threshold_pct * shard["n_shingles"].to_numpy() // 100)
        is_candidate = counts >= min_shared
        keep_mask = (frequencies > 1) & is_candidate[rows]
        shingles = shingles[keep_mask]
        frequencies = frequencies[keep_mask]
        rows = rows[keep_mask]
        counts = counts[is_candidate]
        min_shared = min_shared[is_candidate]
        offsets = lengths_to_offsets(counts)
        lengths = np.minimum(counts - min_shared + min_overlap, counts)
        freq_order = np.argsort(rows << 40 | frequencies, kind="stable")
        prefix_idx = freq_order[concat_ranges(offsets[:-1], lengths)]
        # Exclude rare shingles from min-hashes: they come from edits and would split up near-duplicates.
        median_freq = frequencies[freq_order[offsets[:-1] + counts // 2]]
        frequent_idx = np.flatnonzero(2 * frequencies >= np.repeat(median_freq, counts))
        bounds = np.searchsorted(frequent_idx, offsets)
        return pa.table(
            {
                **{name: shard[name].filter(is_candidate) for name in passthrough_cols},
                "shingles": to_binary_array(shingles, offsets),
                "prefix": to_binary_array(
                    shingles[prefix_idx], lengths_to_offsets(lengths)
                ),
                "frequencies": to_binary_array(
                    frequencies[prefix_idx], lengths_to_offsets(lengths)
                ),
                "least": shingles[frequent_idx[bounds[:-1]]],
                "greatest": shingles[frequent_idx[bounds[1:] - 1]],
            }
        )

    def group_by_shard(*columns: str) -> GroupedData:
        shard_col = pmod(xxhash64("set_id"), num_shards).alias("shard")
        return sets.select(
            shard_col, *(col(name).alias(name) for name in columns)
        ).groupBy("shard")

    shard_counts_df = group_by_shard("shingles").applyInArrow(
        count_shingles, PACKED_SCHEMA
    )
    totals_df = shard_counts_df.groupBy("group").applyInArrow(
        sum_frequencies, PACKED_SCHEMA
    )
    schema = (
        "set_id long, n_shingles long, copies long, shingles binary, prefix binary, "
        "frequencies binary, least long, greatest long"
    )
    cogrouped = group_by_shard(*passthrough_cols, "shingles").cogroup(
        totals_df.groupBy("group")
    )
    return cogrouped.applyInArrow(build_prefixes, schema)


def _unpack_shingles(sets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = raw_bytes(sets["shingles"].combine_chunks())
    return data.view(np.int64), lengths_to_segment_ids(np.diff(offsets) // 8)


def _look_up_frequencies(shingles: np.ndarray, freq_records: np.ndarray) -> np.ndarray:
    frequencies = np.ones(len(shingles), np.int64)
    if len(freq_records):
        freq_records = freq_records.take(np.argsort(freq_records["shingle"]))
        order = np.argsort(shingles)
        candidates = freq_records.take(
            np.searchsorted(freq_records["shingle"], shingles[order]), mode="clip"
        )
        frequencies[order] = np.where(
            candidates["shingle"] == shingles[order], candidates["sets"], 1
        )
    return frequencies
