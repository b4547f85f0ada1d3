"""Read and write binary token shards with Elias-Fano encoded document boundaries.

A dataset is a directory containing ``shards/*.tokens`` and a Parquet ``manifest`` listing the
shards in order. The little-endian shard layout is: ``HEADER``, the n + 1 encoded boundaries, the
encoded document ids relative to the first id, and a flat array of all documents' token ids.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring

from repo_pulse.llm.arrays import to_binary_array, chunk_by_size, lengths_to_offsets
from repo_pulse.llm.cluster import ship_package
from repo_pulse.llm.elias_fano import EliasFano
from repo_pulse.llm.texts import iter_text_slices, select_texts
from repo_pulse.llm.tokenizing import (
    TOKENIZER_SLICE_BYTES,
    encoder_for,
    broadcast_tokenizer,
)
from repo_pulse.sources.storage import Location

MAGIC = b"EFTOKEN1"
HEADER = struct.Struct("<8sIq")  # MAGIC, bytes per token id, first document id
TOKENS_PER_READ = 1 << 20


class _Encoded(NamedTuple):
    doc_ids: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray


def write_token_files(
    docs: DataFrame,
    dataset_dir: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 1 << 24,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, write the ids to shards and return the manifest.

    Documents are sorted by ascending ``doc_id``, nulls last. Rows with duplicate ids are all
    written, ordered by text. A null or empty text produces only ``end_id``. Other columns are
    ignored. A shard rolls over once it reaches ``shard_tokens`` tokens, but never mid-document.
    Empty input produces an empty manifest.

    Each task attempt uses unique file names, and only files from the attempt Spark commits are
    listed in the manifest. The manifest is written last, so readers never see a partial dataset.
    """
    spark = docs.sparkSession
    target = Location(spark, dataset_dir)
    shard_dir = (target / "shards").create().qualified
    definition = broadcast_tokenizer(spark, tokenizer_file)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[_Encoded]:
        for batch in batches:
            for row_slice in iter_text_slices(
                batch["text"], min(TOKENIZER_SLICE_BYTES, shard_tokens)
            ):
                token_ids, offsets = encoder_for(definition.value).encode(
                    batch["text"][row_slice], end_id
                )
                downcast_ids = (
                    token_ids.astype("<u2") if token_ids.max() < 1 << 16 else token_ids
                )
                doc_ids = batch["doc_id"][row_slice].drop_null().to_numpy().copy()
                yield _Encoded(doc_ids, np.diff(offsets), downcast_ids)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        file_system, path = _resolve_filesystem(shard_dir)
        for shard_idx, chunks in enumerate(
            _split_into_shards(encode_batches(batches), shard_tokens)
        ):
            file_name = f"{partition_id:07d}-{shard_idx:06d}-{uuid.uuid4().hex}.tokens"
            with file_system.open_output_stream(f"{path}/{file_name}") as file:
                _write_shard(file, chunks)
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "n_docs": [sum(len(chunk.lengths) for chunk in chunks)],
                    "n_tokens": [sum(len(chunk.ids) for chunk in chunks)],
                }
            )

    ship_package(spark)
    doc_id_order = col("doc_id").asc_nulls_last()
    shards = (
        select_texts(docs)
        .repartitionByRange(doc_id_order, substring("text", 1, 32))
        .sortWithinPartitions(doc_id_order, "text")
        .mapInArrow(write_partition, "file string, n_docs long, n_tokens long")
    )
    token_offset = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    shards.withColumn("start", token_offset).write.parquet((target / "manifest").path)
    return spark.read.parquet((target / "manifest").path)


def read_token_files(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, regardless of their width on disk.
    """
    source = Location(spark, dataset_dir)
    shard_dir = (source / "shards").qualified

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = _resolve_filesystem(shard_dir)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with file_system.open_input_file(f"{path}/{entry['file']}") as file:
                yield from TokenShard(file).documents(entry["start"])

    ship_package(spark)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    manifest = spark.read.parquet((source / "manifest").path).repartition(
        num_partitions
    )
    return manifest.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenShard:
    """Random-access reader for the documents in an open shard, for use in training loops."""

    def __init__(self, file: BinaryIO) -> None:
        magic, self._width, self._first_doc_id = HEADER.unpack(file.read(HEADER.size))
        if magic != MAGIC:
            raise ValueError("not a token shard")
        self._boundaries = EliasFano.read(file)
        self._doc_ids = EliasFano.read(file)
        self._file, self._ids_at = file, file.tell()

    def __len__(self) -> int:
        return self._boundaries.count - 1

    def __getitem__(self, number: int) -> np.ndarray:
        return self._read(*self._boundaries.take([number, number + 1]))

    def documents(self, token_offset: int) -> Iterator[pa.RecordBatch]:
        """Yield batches of all documents in order, adding ``token_offset`` to each ``start``."""
        boundaries = self._boundaries.take(np.arange(len(self) + 1)).astype(np.int64)
        relative_doc_ids = self._doc_ids.take(np.arange(self._doc_ids.count)).view(
            np.int64
        )
        null_doc_ids = pa.nulls(len(self) - len(relative_doc_ids), pa.int64())
        doc_ids = pa.concat_arrays(
            [pa.array(relative_doc_ids + self._first_doc_id), null_doc_ids]
        )
        for row_slice in chunk_by_size(np.diff(boundaries), TOKENS_PER_READ):
            offsets = boundaries[row_slice.start : row_slice.stop + 1]
            token_ids = self._read(offsets[0], offsets[-1]).astype("<u4")
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[row_slice],
                    "start": token_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(token_ids, offsets - offsets[0]),
                }
            )

    def _read(self, start: int, end: int) -> np.ndarray:
        count = int(end - start)
        self._file.seek(self._ids_at + int(start) * self._width)
        return np.frombuffer(
            self._file.read(count * self._width), f"<u{self._width}", count
        )


def _split_into_shards(
    chunks: Iterable[_Encoded], shard_tokens: int
) -> Iterator[list[_Encoded]]:
    buffer, num_tokens = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_tokens += len(chunk.ids)
        if num_tokens >= shard_tokens:
            yield buffer
            buffer, num_tokens = [], 0
    if buffer:
        yield buffer


def _write_shard(file: BinaryIO, chunks: list[_Encoded]) -> None:
    doc_ids = np.concatenate([chunk.doc_ids for chunk in chunks])
    lengths = np.concatenate([chunk.lengths for chunk in chunks])
    first_doc_id = int(doc_ids[0]) if len(doc_ids) else 0
    width = max(chunk.ids.itemsize for chunk in chunks)
    file.write(HEADER.pack(MAGIC, width, first_doc_id))
    file.write(EliasFano.encode(lengths_to_offsets(lengths)).to_bytes())
    file.write(EliasFano.encode(doc_ids - first_doc_id).to_bytes())
    for chunk in chunks:
        file.write(chunk.ids.astype(f"<u{width}", copy=False).tobytes())


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)
