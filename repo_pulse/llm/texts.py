"""Helpers for document DataFrames, and for vectorized word splitting and hashing within tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from repo_pulse.llm.arrays import chunk_by_size, mix64, concat_ranges, raw_bytes
from repo_pulse.llm.cluster import ship_package

# Bytes of text a task processes at a time. A longer document is processed whole.
SLICE_BYTES = 2 << 20
BYTES_PER_WORD = 6

# Odd base for polynomial hashing modulo 2**64. These hashes are collision-prone on long, regular
# strings, so their input length is capped. They are computed in cache-sized chunks.
HASH_BASE = 0x9E3779B97F4A7C15
MAX_POLYNOMIAL_LENGTH = 255
HASH_STEP = 1 << 16


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"))


def row_key() -> Column:
    """Hash the id and text into a key that, with the id, identifies rows up to exact duplicates."""
    text = coalesce(col("text").cast("string"), lit(""))
    return xxhash64(col("doc_id").cast("bigint"), text).alias("row_key")


def join_by_row(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on ``row_key`` and ``doc_id``, using null-safe equality for the id."""
    right = right.withColumnsRenamed({"row_key": "fact_key", "doc_id": "fact_id"})
    joined = left.join(right, expr("row_key = fact_key AND doc_id <=> fact_id"), how)
    return joined.drop("fact_key", "fact_id")


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``row_key``, nesting all columns in ``row`` to avoid name collisions."""
    return docs.select(
        col("doc_id").cast("bigint"), row_key(), struct("*").alias("row")
    )


def count_total_bytes(texts: DataFrame) -> int:
    """Return the total size of all texts in UTF-8 bytes."""
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


def estimate_total_words(texts: DataFrame) -> int:
    """Estimate the total word count, for sizing groups."""
    return count_total_bytes(texts) // BYTES_PER_WORD


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Iterate over row slices containing about ``slice_bytes`` bytes of text each."""
    return chunk_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), slice_bytes)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of whole rows containing about ``slice_bytes`` of ``text``."""

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], slice_bytes):
                yield func(batch[row_slice])
        pa.default_memory_pool().release_unused()  # Idle workers would otherwise hold this memory.

    ship_package(df.sparkSession)
    return df.mapInArrow(map_partition, schema)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 4)


class Words(NamedTuple):
    """Word boundaries for a batch: text ``i`` has words ``offsets[i]`` to ``offsets[i + 1]``."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, byte_class_table: np.ndarray | None = None) -> Words:
        """Split on ASCII whitespace or, given ``byte_class_table``, where the byte class changes.

        Bytes of class 0 are separators and are not part of any word.
        """
        data, text_offsets = raw_bytes(texts)
        byte_classes = np.zeros(len(data) + 2, np.uint8)
        byte_classes[1:-1] = (
            ~is_space(data) if byte_class_table is None else byte_class_table.take(data)
        )
        is_boundary = byte_classes[1:] != byte_classes[:-1]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary & (byte_classes[1:] != 0))
        ends = np.flatnonzero(is_boundary & (byte_classes[:-1] != 0))
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        capped_ends = np.minimum(self.ends, self.starts + MAX_POLYNOMIAL_LENGTH)
        hashes = np.empty(len(capped_ends), np.uint64)
        for chunk_start, prefix_sums in _iter_prefix_sums(self.data):
            word_slice = slice(
                *np.searchsorted(self.starts, [chunk_start, chunk_start + HASH_STEP])
            )
            starts = self.starts[word_slice] - chunk_start
            hashes[word_slice] = mix64(
                (
                    prefix_sums[capped_ends[word_slice] - chunk_start]
                    - prefix_sums[starts]
                )
                * _compute_powers(-1)[starts]
            )
        for word_idx in np.flatnonzero(capped_ends < self.ends):
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes


def hash_byte_grams(data: np.ndarray, size: int) -> np.ndarray:
    """Return a 64-bit rolling hash of every n-gram of ``size`` bytes."""
    if size > MAX_POLYNOMIAL_LENGTH:
        raise ValueError(
            f"byte grams may be {MAX_POLYNOMIAL_LENGTH} bytes long at most"
        )
    hashes = np.empty(max(0, len(data) - size + 1), np.uint64)
    for chunk_start, prefix_sums in _iter_prefix_sums(data):
        count = min(HASH_STEP, len(hashes) - chunk_start)
        if count > 0:
            raw_hashes = (
                prefix_sums[size : size + count] - prefix_sums[:count]
            ) * _compute_powers(-1)[:count]
            hashes[chunk_start : chunk_start + count] = mix64(raw_hashes)
    return hashes


def hash_grams(symbols: np.ndarray, size: int) -> np.ndarray:
    """Return a 64-bit hash of every n-gram of ``size`` already-hashed symbols."""
    hashes = np.zeros(max(0, len(symbols) - size + 1), np.uint64)
    for shift in range(size):
        hashes *= np.uint64(HASH_BASE)
        hashes += symbols[shift : shift + len(hashes)]
    return mix64(hashes)


def get_window_starts(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts of all windows of ``size`` that fit in a segment, and counts per segment."""
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    return concat_ranges(offsets[:-1], counts), counts


def _iter_prefix_sums(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    for chunk_start in range(0, len(data), HASH_STEP):
        chunk = data[chunk_start : chunk_start + HASH_STEP + MAX_POLYNOMIAL_LENGTH]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(
            (chunk + np.uint64(1)) * _compute_powers(1)[: len(chunk)],
            out=prefix_sums[1:],
        )
        yield chunk_start, prefix_sums


@cache
def _compute_powers(exponent: int) -> np.ndarray:
    factor = pow(HASH_BASE, exponent, 1 << 64)
    return np.cumprod(np.full(HASH_STEP + MAX_POLYNOMIAL_LENGTH, factor, np.uint64))
