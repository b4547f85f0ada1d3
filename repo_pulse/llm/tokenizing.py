"""Batch tokenization that encodes each distinct text fragment only once.

A BPE tokenizer pre-tokenizes text into words before applying merges. Texts can therefore be split
at any guaranteed pre-tokenizer boundary, and each worker caches the results per fragment.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from repo_pulse.llm.arrays import to_binary_array, raw_bytes
from repo_pulse.llm.texts import is_space

TOKENIZER_SLICE_BYTES = 6 << 20
REMEMBERED_BYTES = 48 << 20
FRAGMENTS_PER_CALL = 8192

# Tokenizer pipeline steps that never operate across fragment boundaries.
LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# UTF-8 lead bytes of all non-ASCII whitespace, and punctuation that ends a sequence of letters.
MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
PUNCTUATION = b'!"#$%&()*+,-./:;?'


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("pass the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a tokenizer file's contents so executors do not need a local copy."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def is_gpt2_pre_tokenizer(step: dict | None) -> bool:
    """Return whether a pre-tokenizer is ByteLevel with its built-in regex and no prefix space."""
    is_byte_level = bool(step) and step["type"] == "ByteLevel"
    return (
        is_byte_level and step.get("use_regex", True) and not step["add_prefix_space"]
    )


class FragmentCache:
    """A size-bounded cache of the results of applying ``compute`` to text fragments.

    If the tokenizer's splitting rules are not recognized, each text is treated as one fragment.
    """

    def __init__(self, config: dict, compute: Callable[[list[str]], pa.Array]) -> None:
        self._compute = compute
        self._known = pa.array([], pa.binary())
        self._results = compute([])
        self._opens_word, self._closes_word = np.zeros((2, 256), bool)
        if _supports_fragment_splitting(config):
            added_tokens = [
                token["content"].encode() for token in config["added_tokens"]
            ]
            self._opens_word[0x21:] = True
            self._opens_word[
                [*MULTIBYTE_SPACE_LEAD_BYTES, *(token[0] for token in added_tokens)]
            ] = False
            self._closes_word[list(set(PUNCTUATION).difference(*added_tokens))] = True

    def results(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the per-fragment results in order, and each text's offset into them."""
        data, text_offsets = raw_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_letter = (data[:-1] | 0x20) - np.uint8(ord("a")) < 26
        is_boundary[1:-1] = is_letter & self._closes_word[data[1:]]
        is_boundary[:-2] |= is_space(data[:-1]) & self._opens_word[data[1:]]
        is_boundary[text_offsets[1:] - 1] = (
            False  # The next byte belongs to a different text.
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = to_binary_array(data, boundaries).dictionary_encode()
        results = self._recall(fragments.dictionary).take(fragments.indices)
        return results, np.searchsorted(boundaries, text_offsets)

    def _recall(self, unique_fragments: pa.Array) -> pa.Array:
        while self._known.nbytes + self._results.nbytes > REMEMBERED_BYTES:
            half = (
                len(self._known) // 2
            )  # Keep the older half: common fragments tend to come first.
            self._known, self._results = self._known[:half], self._results[:half]
        match_indices = (
            pc.index_in(self._known, unique_fragments).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(unique_fragments), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        misses = unique_fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        computed = (
            self._compute(
                misses[start : start + FRAGMENTS_PER_CALL].cast(pa.string()).to_pylist()
            )
            for start in range(0, len(misses), FRAGMENTS_PER_CALL)
        )
        self._results = pa.concat_arrays([self._results, *computed])
        self._known = pa.concat_arrays([self._known, misses])
        return self._results.take(cache_indices)


class Encoder:
    """Encodes text with ``tokenizers``, without adding special tokens, truncating or padding."""

    def __init__(self, definition: str) -> None:
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Each Spark task has one core.
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._fragments = FragmentCache(json.loads(definition), self._encode_each)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and the text offsets."""
        token_lists, fragment_offsets = self._fragments.results(texts)
        offsets = token_lists.offsets.to_numpy()[fragment_offsets]
        ids = np.insert(token_lists.values.to_numpy(), offsets[1:], end_id)
        return ids.astype("<u4", copy=False), offsets + np.arange(len(offsets))

    def _encode_each(self, fragments: list[str]) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            fragments, add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the per-worker encoder, whose fragment cache is reused across tasks."""
    return Encoder(definition)


def _supports_fragment_splitting(config: dict) -> bool:
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first, *rest = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    return (
        all(step in LOCAL_NORMALIZERS for step in normalizers)
        and (first == WORD_SPLIT or (is_gpt2_pre_tokenizer(first) and not normalizers))
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in rest
        )
        and not any(
            any(
                token[option]
                for option in ("lstrip", "rstrip", "single_word", "normalized")
            )
            or any(map(str.isspace, token["content"]))
            for token in config["added_tokens"]
        )
    )
