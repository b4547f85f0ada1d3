"""Check token counts, token files and packing against the tokenizers library on unsplit texts."""

from __future__ import annotations

import io
import json
from collections import Counter
from itertools import combinations
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from repo_pulse.llm import tokenizing
from repo_pulse.llm.elias_fano import EliasFano
from repo_pulse.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_documents,
    plan_bins,
)
from repo_pulse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from repo_pulse.llm.token_counts import TokenCounter, count_tokens
from repo_pulse.llm.token_files import TokenShard, read_token_files, write_token_files
from repo_pulse.llm.tokenizing import Encoder, tokenizer_path
from tests.llm.corpora import to_multiset, documents, make_edge_case_corpus

EDGE_CASE_SYMBOLS = [
    *"   \n\t\r\v\f\x1c\x85\xa0\u1680\u2003\u2028\u3000\u200b\0.,!'\"<|>-=1ΣİßéZ漢🙂\u0301\u0338",
    *(
        "'s",
        "'LL",
        "n't",
        "the",
        "aaaa",
        "2024",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|end",
    ),
]


def encode_reference(name: str, texts: list) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def make_edge_case_texts() -> list[str]:
    rng = Random(10)
    return [
        "".join(rng.choices(EDGE_CASE_SYMBOLS, k=rng.randint(0, 14)))
        for _ in range(6000)
    ]


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_fragment_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 50_000)
    encoder = Encoder(Path(tokenizer_path(name)).read_text())
    texts = make_edge_case_texts()
    for batch in (texts[:4000], texts[2000:]):
        ids, offsets = encoder.encode(pa.array(batch), end_id=2)
        actual = [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])]
        assert actual == [[*expected, 2] for expected in encode_reference(name, batch)]


def test_unrecognized_tokenizer_config_falls_back_to_full_text_encoding():
    config = json.loads(Path(tokenizer_path(BYTE_TOKENIZER)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(config)
    text = "one, two\nthree."
    ids, _ = Encoder(tokenizer_json).encode(pa.array([text]), end_id=2)
    assert ids[:-1].tolist() == Tokenizer.from_str(tokenizer_json).encode(text).ids


def test_bpe_token_counts_match_reference():
    texts = [*make_edge_case_texts(), "ab" * 50_000, " " * 5000]
    counts = TokenCounter(Path(tokenizer_path(BYTE_TOKENIZER)).read_text()).count(
        pa.array(texts)
    )
    assert counts.tolist() == list(map(len, encode_reference(BYTE_TOKENIZER, texts)))


@pytest.mark.parametrize(
    "rows", [make_edge_case_corpus(), [(1, None)], []], ids=["odd", "null", "none"]
)
def test_token_counts(spark, rows):
    ids = encode_reference(BYTE_TOKENIZER, [text for _, text in rows])
    expected = [
        (row[0], len((row[1] or "").encode()), len(tokens))
        for row, tokens in zip(rows, ids)
    ]
    actual = count_tokens(documents(spark, rows), tokenizer_path(BYTE_TOKENIZER))
    assert to_multiset(actual) == to_multiset(expected)


def test_count_tokens_requires_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), tokenizer_path(WORD_TOKENIZER))


@pytest.mark.parametrize(
    "count, largest", [(0, 1), (1, 1), (999, 3), (5000, 10**7), (9, 2**64)]
)
def test_elias_fano_round_trip(count, largest):
    rng = np.random.default_rng(count)
    values = np.sort(rng.integers(0, largest, count, np.uint64))
    serialized = EliasFano.encode(values).to_bytes()
    indices = rng.permutation(count)
    assert (
        EliasFano.read(io.BytesIO(serialized)).take(indices) == values[indices]
    ).all()
    assert 8 * (len(serialized) - 64) <= count * (
        2.4 + np.log2(max(largest / max(count, 1), 1))
    )


@pytest.mark.parametrize("rows", [make_edge_case_corpus(), []], ids=["odd", "none"])
def test_token_files_round_trip(spark, tmp_path, rows):
    output_dir = str(tmp_path / "tokens")
    tokenizer = tokenizer_path(WORD_TOKENIZER)
    manifest = write_token_files(
        documents(spark, rows), output_dir, tokenizer, 2, shard_tokens=3000
    )
    (tmp_path / "tokens/shards/left-by-a-lost-attempt.tokens").write_bytes(b"")
    rows = sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, (row[1] or "").encode())
    )
    ids = [
        [*tokens, 2]
        for tokens in encode_reference(WORD_TOKENIZER, [text for _, text in rows])
    ]
    starts = np.cumsum([0, *map(len, ids)]).tolist()
    expected = [
        (row[0], start, len(tokens), as_bytes(tokens))
        for row, start, tokens in zip(rows, starts, ids)
    ]
    assert to_multiset(read_token_files(spark, output_dir)) == to_multiset(expected)
    for entry in manifest.collect():
        with open(tmp_path / "tokens/shards" / entry.file, "rb") as file:
            shard = TokenShard(file)
            assert (
                shard[len(shard) - 1].tolist()
                == ids[starts.index(entry.start) + len(shard) - 1]
            )


def test_subset_sum_maximizes_total_within_capacity():
    rng = Random(11)
    for _ in range(200):
        lengths, capacity = rng.choices(range(1, 30), k=8), rng.randrange(70)
        sums = (
            sum(subset) for size in range(9) for subset in combinations(lengths, size)
        )
        selected = solve_subset_sum(sorted(set(lengths)), Counter(lengths), capacity)
        assert sum(selected) == max(total for total in sums if total <= capacity)
        assert Counter(selected) <= Counter(lengths)


def test_bin_plan_beats_first_fit_and_stays_compact_for_large_corpus():
    assert plan_bins({5: 1, 4: 2, 3: 1, 2: 2}, 10) == [([5, 3, 2], 1), ([4, 4, 2], 1)]
    histogram = {length: 10**11 // length for length in range(1, 256)}
    plan = plan_bins(histogram, 256)
    packed_counts = Counter()
    for pattern, repeats in plan:
        packed_counts.update(
            {length: pattern.count(length) * repeats for length in set(pattern)}
        )
    assert packed_counts == histogram
    assert len(plan) < 2000


@pytest.mark.parametrize("rows", [make_edge_case_corpus(), []], ids=["odd", "none"])
def test_every_token_is_packed_once_without_gaps(spark, rows):
    chunks_df = pack_documents(
        documents(spark, rows), tokenizer_path(BYTE_TOKENIZER), 2, 256
    )
    expected = []
    for (doc_id, _), ids in zip(
        rows, encode_reference(BYTE_TOKENIZER, [text for _, text in rows])
    ):
        ends = range(len(ids) + 1, 0, -256)[::-1]
        for chunk, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, chunk, start, end - start, as_bytes([*ids, 2][start:end]))
            )
    sorted_chunks = sorted(chunks_df.collect(), key=lambda chunk: chunk.offset)
    assert to_multiset(chunk[:5] for chunk in sorted_chunks) == to_multiset(expected)
    sequences = {}
    for chunk in sorted_chunks:
        assert 4 * chunk.offset == len(sequences.setdefault(chunk.sequence_id, b""))
        sequences[chunk.sequence_id] += chunk.ids
    assert all(len(ids) <= 4 * 256 for ids in sequences.values())
    assert len(sequences) <= 1.06 * sum(chunk.length for chunk in sorted_chunks) / 256
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(chunks_df).collect()
    } == sequences
