"""Shuffle large numbers of tiny records by packing them into one row per group and input batch.

One Spark row per word of a corpus would be mostly overhead. Instead, each task sorts its records
by group and emits each group's records as a single binary value, which Spark shuffles as usual.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from repo_pulse.llm.arrays import (
    to_binary_array,
    changes,
    concat_ranges,
    raw_bytes,
    runs,
)
from repo_pulse.llm.texts import SLICE_BYTES, map_texts

PACKED_SCHEMA = "group long, records binary"
RECORDS_PER_GROUP = 1 << 20
MIN_GROUPS = 32
# Sentinel fingerprint for a record whose hash the mapper has already identified as a duplicate.
KNOWN_DUPLICATE = 0

GroupReducer = Callable[[np.ndarray], tuple[pa.RecordBatch, np.ndarray]]


def compute_group_count(
    record_count: int, records_per_group: int = RECORDS_PER_GROUP
) -> int:
    """Return the group count for about ``records_per_group`` each, and at least ``MIN_GROUPS``."""
    return max(MIN_GROUPS, -(-record_count // records_per_group))


def build_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from the given fields, zero-filling the others."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def pack(group_ids: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """Pack records into one ``PACKED_SCHEMA`` row per non-empty group. Ids must be non-negative."""
    order = np.argsort(
        group_ids.astype(np.min_scalar_type(group_ids.max(initial=0))), kind="stable"
    )
    starts, _ = runs(group_ids[order])
    payloads = to_binary_array(records.take(order), np.append(starts, len(order)))
    return pa.record_batch(
        {"group": group_ids[order[starts]].astype(np.int64), "records": payloads}
    )


def unpack(packed: pa.RecordBatch | pa.Table, dtype: np.dtype) -> np.ndarray:
    """Unpack ``PACKED_SCHEMA`` rows into a single array of records."""
    column = packed["records"]
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return raw_bytes(column)[0].view(dtype)


def reduce_group(
    batches: Iterable[pa.RecordBatch],
    dtype: np.dtype,
    capacity: int,
    reducer: GroupReducer,
) -> Iterator[pa.RecordBatch]:
    """Reduce one group in bounded memory, even if a hot key dominates it.

    ``reducer`` returns its output so far and the records to carry over to its next call.
    """
    buffer, size, limit = [], 0, 2 * capacity
    for batch in batches:
        if size >= limit:
            output, carryover = reducer(_drain_and_concat(buffer))
            yield output
            buffer = [carryover]
            size = len(carryover)
            limit = len(carryover) + capacity
        buffer.append(unpack(batch, dtype))
        size += len(buffer[-1])
    if buffer:
        yield reducer(_drain_and_concat(buffer))[0]


def find_duplicate_records(
    texts: DataFrame,
    extract_records: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    dtype: np.dtype,
    estimated_count: int,
    build_output: Callable[[np.ndarray], pa.RecordBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``build_output`` to all records whose hash occurs more than once in the corpus.

    ``extract_records`` returns hashes and their records, about ``estimated_count`` in total.
    Half of each hash selects the group and the other half fills the ``fingerprint`` field, so there
    are a few false positives but no false negatives. A record may be emitted more than once.
    """
    group_count = compute_group_count(estimated_count)

    def map_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, records = extract_records(batch)
        records["fingerprint"], shuffle_keys = hashes, hashes >> 32
        # The hash's own group needs only two copies to detect a duplicate. Extras may go anywhere.
        order = np.argsort(hashes)
        starts, counts = runs(hashes[order])
        extra_indexes = order[
            concat_ranges(starts[counts > 2] + 2, counts[counts > 2] - 2)
        ]
        records["fingerprint"][extra_indexes] = KNOWN_DUPLICATE
        shuffle_keys[extra_indexes] = extra_indexes
        return pack(shuffle_keys % group_count, records)

    def detect_duplicates(records: np.ndarray) -> tuple[pa.RecordBatch, np.ndarray]:
        keys = records["fingerprint"].astype(np.int64) << 31 | np.arange(len(records))
        keys.sort()
        fingerprints = keys >> 31
        order = keys & ((1 << 31) - 1)
        is_first = changes(fingerprints)
        is_unique = (
            is_first & np.append(is_first[1:], True) & (fingerprints != KNOWN_DUPLICATE)
        )
        return build_output(records.take(order[~is_unique])), records.take(
            order[is_first]
        )

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduce_group(batches, dtype, RECORDS_PER_GROUP, detect_duplicates)

    packed = map_texts(texts, map_batch, PACKED_SCHEMA, slice_bytes)
    return packed.groupBy("group").applyInArrow(reduce_batches, schema)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows already sorted by ``keys`` so that no key spans two batches."""
    carryover = None
    for batch in filter(len, batches):
        batch = batch if carryover is None else pa.concat_batches([carryover, batch])
        last_key_start = runs(*(batch[key].to_numpy() for key in keys))[0][-1]
        carryover = batch[last_key_start:]
        if last_key_start:
            yield batch[:last_key_start]
    if carryover is not None:
        yield carryover


def _drain_and_concat(chunks: list[np.ndarray]) -> np.ndarray:
    """Concatenate and clear ``chunks``. NumPy copies bytes much faster than structured fields."""
    combined = np.concatenate([chunk.view(np.uint8) for chunk in chunks]).view(
        chunks[0].dtype
    )
    chunks.clear()
    return combined
