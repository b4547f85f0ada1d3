"""Elias-Fano encoding of sorted integers, with random access.

For n values below u, the low log2(u / n) bits of each are stored in a packed array. The high part
h of value i sets bit ``h + i`` of a bit vector, so it is recovered by selecting the i-th set bit.
This takes about 2 + log2(u / n) bits per value, plus a quarter of a bit for the select directory.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

from repo_pulse.llm.arrays import lengths_to_offsets

HEADER = struct.Struct(
    "<III"
)  # value count, low bits per value, bit vector block count
BLOCK_BYTES = 32


@dataclass(frozen=True)
class EliasFano:
    """An encoded non-decreasing sequence of fewer than 2**32 unsigned 64-bit values."""

    count: int
    low_bits: int
    lows: np.ndarray
    blocks: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode ``values``, which must be in non-decreasing order."""
        values, count = values.astype(np.uint64), len(values)
        if (values[1:] < values[:-1]).any():
            raise ValueError("values must not descend")
        max_value = int(values[-1]) if count else 0
        low_bits = max((max_value // max(count, 1)).bit_length() - 1, 0)
        lows = np.empty((count, low_bits), np.uint8)
        for bit in range(low_bits):
            lows[:, bit] = (values >> bit) & 1
        block_count = ((max_value >> low_bits) + count) // (8 * BLOCK_BYTES) + 1
        highs = np.zeros((block_count, 8 * BLOCK_BYTES), bool)
        highs.flat[(values >> low_bits).astype(np.int64) + np.arange(count)] = True
        ones_before = lengths_to_offsets(highs.sum(axis=1))[:-1].astype("<u4")
        return cls(
            count, low_bits, np.packbits(lows), np.packbits(highs, axis=1), ones_before
        )

    def take(self, indexes: np.ndarray) -> np.ndarray:
        """Return the values at ``indexes``. Each costs one directory search and one block scan."""
        indexes = np.asarray(indexes, np.int64)
        if ((indexes < 0) | (indexes >= self.count)).any():
            raise IndexError("index outside the sequence")
        values = (self._select(indexes) - indexes).astype(np.uint64) << self.low_bits
        for bit in range(self.low_bits):
            pos = indexes * self.low_bits + bit
            values |= ((self.lows[pos >> 3] >> (7 - (pos & 7))) & 1).astype(
                np.uint64
            ) << bit
        return values

    def to_bytes(self) -> bytes:
        """Serialise the sequence in the format expected by ``read``."""
        arrays = (self.lows, self.blocks, self.ones_before)
        header = HEADER.pack(self.count, self.low_bits, len(self.blocks))
        return header + b"".join(array.tobytes() for array in arrays)

    @classmethod
    def read(cls, stream: BinaryIO) -> EliasFano:
        """Deserialise the sequence at the current position of ``stream`` and advance past it."""
        count, low_bits, block_count = HEADER.unpack(stream.read(HEADER.size))
        lows = np.frombuffer(stream.read((count * low_bits + 7) // 8), np.uint8)
        blocks = np.frombuffer(stream.read(block_count * BLOCK_BYTES), np.uint8)
        ones_before = np.frombuffer(stream.read(4 * block_count), "<u4")
        return cls(count, low_bits, lows, blocks.reshape(-1, BLOCK_BYTES), ones_before)

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        rows = np.arange(len(ranks))
        block_idx = (
            np.searchsorted(self.ones_before, ranks.astype(np.uint32), "right") - 1
        )
        rank_in_block = ranks - self.ones_before[block_idx]
        block_bytes = self.blocks[block_idx]
        byte_ranks = np.cumsum(np.bitwise_count(block_bytes), axis=1, dtype=np.int16)
        byte_idx = (byte_ranks <= rank_in_block[:, None]).sum(axis=1)
        target_bytes = block_bytes[rows, byte_idx]
        rank_in_byte = (
            rank_in_block - byte_ranks[rows, byte_idx] + np.bitwise_count(target_bytes)
        )
        bit_ranks = np.cumsum(
            np.unpackbits(target_bytes[:, None], axis=1), axis=1, dtype=np.int8
        )
        return (block_idx * BLOCK_BYTES + byte_idx) * 8 + (
            bit_ranks <= rank_in_byte[:, None]
        ).sum(axis=1)
