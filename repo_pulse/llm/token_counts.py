"""BPE token counting using a heap and a linked list, without materializing token ids."""

from __future__ import annotations

import json
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from repo_pulse.llm.arrays import lengths_to_offsets
from repo_pulse.llm.texts import map_texts, select_texts
from repo_pulse.llm.tokenizing import (
    TOKENIZER_SLICE_BYTES,
    FragmentCache,
    broadcast_tokenizer,
    is_gpt2_pre_tokenizer,
)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, in one pass without a shuffle.

    ``tokenizer_file`` is a byte-level BPE file from the ``tokenizers`` library, and counts match
    that library's: no special tokens are added, and one that appears in a text counts as one token.
    Null and empty texts have zero bytes and tokens. Long texts are never truncated. Rows with null
    or duplicate ids are counted normally. Other columns are ignored.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    _require_byte_level_bpe(json.loads(definition.value))

    def count_batch_tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "n_tokens": _get_token_counter(definition.value).count(batch["text"]),
            }
        )

    schema = "doc_id long, n_bytes long, n_tokens long"
    return map_texts(
        select_texts(docs), count_batch_tokens, schema, TOKENIZER_SLICE_BYTES
    )


def count_merges(word: str, ranks: dict[tuple[str, str], int]) -> int:
    """Count the BPE merges applied to ``word`` (lowest rank first, then leftmost) in O(n log n)."""
    heap = [
        (ranks[pair], left) for left, pair in enumerate(pairwise(word)) if pair in ranks
    ]
    heapify(heap)
    # The empty string is the sentinel for both ends of the list and a tombstone for merged symbols.
    symbols = [*word, ""]
    next_idx = list(range(1, len(word) + 2))
    prev_idx = list(range(-1, len(word)))
    get_rank, num_merges = ranks.get, 0
    while heap:
        rank, left = heappop(heap)
        right = next_idx[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        successor = next_idx[left] = next_idx[right]
        prev_idx[successor] = left
        num_merges += 1
        if (rank := get_rank((symbols[prev_idx[left]], merged))) is not None:
            heappush(heap, (rank, prev_idx[left]))
        if (rank := get_rank((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return num_merges


class TokenCounter:
    """Counts tokens using the BPE merge ranks from a tokenizer definition."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        merges = config["model"]["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._fragments = FragmentCache(config, self._count_each)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        counts, fragment_offsets = self._fragments.results(texts)
        return np.diff(lengths_to_offsets(counts.to_numpy())[fragment_offsets])

    def _count_each(self, fragments: list[str]) -> pa.Array:
        return pa.array(
            [self._count_one(fragment) for fragment in fragments], pa.int32()
        )

    def _count_one(self, fragment: str) -> int:
        parts = self._special.split(fragment)
        num_tokens = len(parts) - 1
        for part in parts:
            for word, _ in self._split(part):
                num_tokens += len(word) - count_merges(word, self._ranks)
        return num_tokens


@lru_cache(maxsize=1)
def _get_token_counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def _require_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("lstrip", "rstrip", "single_word")
    if (
        model["type"] != "BPE"
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
        or config["normalizer"]
        or not is_gpt2_pre_tokenizer(config["pre_tokenizer"])
    ):
        raise ValueError(
            "tokens can only be counted for a plain byte-level BPE tokenizer"
        )
