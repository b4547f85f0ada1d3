"""Test every text operator on degenerate corpora with small Arrow batches.

The synthetic texts either use a vocabulary so small that they all overlap, or contain no words.
"""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from repo_pulse.llm.decontamination import build_contamination_report
from repo_pulse.llm.jaccard import find_similarity_groups
from repo_pulse.llm.packing import pack_documents
from repo_pulse.llm.pii import find_personal_data, redact, train_tagger
from repo_pulse.llm.pii_examples import generate_seed_examples
from repo_pulse.llm.quality import train_quality_model
from repo_pulse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from repo_pulse.llm.suffix_array import remove_repeated_bytes
from repo_pulse.llm.suffix_trees import remove_repeated_passages
from repo_pulse.llm.token_counts import count_tokens
from repo_pulse.llm.token_files import read_token_files, write_token_files
from repo_pulse.llm.tokenizing import tokenizer_path
from repo_pulse.sources.tables import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import to_multiset, documents

SPECIAL_SYMBOLS = [
    *" \t\n\r\x0b\x1c\x85\xa0 　́\0'.@+-()0149sİΣß漢🙂",
    "<|endoftext|>",
    "'ll",
]


def generate_texts(symbols: list[str], separator: str, size_limit: int) -> list[tuple]:
    rng = Random(21)
    sizes = rng.choices(range(size_limit), k=120)
    return [
        (n, separator.join(rng.choices(symbols, k=size)))
        for n, size in enumerate(sizes)
    ]


CORPORA = {
    "two_words": generate_texts(["a", "a", "B"], " ", 30),
    "marks": generate_texts(SPECIAL_SYMBOLS, "", 40),
    "blank": [(1, None), (2, ""), (3, None), (4, " "), (5, "\n\n")],
}


@pytest.fixture(params=CORPORA)
def rows(request, configure) -> list[tuple]:
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    return CORPORA[request.param]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_seed_examples(spark, count=300))


def encode_reference(tokenizer_name: str, rows: list[tuple]) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return {
        n: tokenizer.encode(text or "", add_special_tokens=False).ids
        for n, text in rows
    }


def test_repeated_bytes(spark, rows):
    result_df = remove_repeated_bytes(
        documents(spark, rows), min_bytes=14, seed_bytes=4
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force.without_repeated_bytes(rows, 14)
    )


def test_repeated_passages(spark, rows):
    result_df = remove_repeated_passages(
        documents(spark, rows), window=7, group_suffixes=64, passes=1
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force.deduplicate_passages(rows, 7)
    )


def test_similarity_groups(spark, rows):
    result_df = find_similarity_groups(documents(spark, rows))
    assert to_multiset(result_df) == to_multiset(
        brute_force.jaccard_groups(rows, 75, 5)
    )


def test_contamination(spark, rows):
    items = ["a B B a B", "B a a a B B a", "a a a a a a a a a a a a a"]
    benchmark_df = create_local_df(
        spark, list(enumerate(items)), "item_id long, text string"
    )
    report = build_contamination_report(documents(spark, rows), benchmark_df).collect()
    exact_match_ids = {
        n for n, text in rows if any(item in (text or "") for item in items)
    }
    assert len(report) == len(rows)
    assert exact_match_ids <= {row.doc_id for row in report if row.contaminated}


def test_quality_scores(spark, rows):
    docs_df = documents(spark, rows)
    model = train_quality_model(
        docs_df, docs_df.selectExpr("doc_id", "doc_id % 2 AS quality")
    )
    scores = [score for (score,) in docs_df.select(model.score(spark)).collect()]
    assert sum(0 < score < 1 for score in scores) == len(rows)


def test_personal_data(spark, rows, tagger):
    spans_by_doc = dict(find_personal_data(documents(spark, rows), tagger).collect())
    redacted_texts = dict(
        redact(documents(spark, rows), tagger).select("doc_id", "text").collect()
    )
    for doc_id, text in rows:
        pattern_matches = [span[:3] for span in spans_by_doc[doc_id] if span.by_pattern]
        assert pattern_matches == brute_force.pattern_spans(text)
        assert (redacted_texts[doc_id] == text) == (not spans_by_doc[doc_id])


def test_token_counts(spark, rows):
    result_df = count_tokens(documents(spark, rows), tokenizer_path(BYTE_TOKENIZER))
    expected = {
        doc_id: len(ids)
        for doc_id, ids in encode_reference(BYTE_TOKENIZER, rows).items()
    }
    assert dict(result_df.select("doc_id", "n_tokens").collect()) == expected


def test_token_files(spark, rows, folder):
    write_token_files(
        documents(spark, rows), folder.path, tokenizer_path(WORD_TOKENIZER), 2, 50
    )
    stored_rows = read_token_files(spark, folder.path).collect()
    actual = {row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows}
    assert actual == {
        doc_id: [*ids, 2]
        for doc_id, ids in encode_reference(WORD_TOKENIZER, rows).items()
    }


def test_packing(spark, rows):
    chunks_df = pack_documents(
        documents(spark, rows), tokenizer_path(BYTE_TOKENIZER), 2, capacity=8
    )
    actual = {}
    for chunk in chunks_df.orderBy("piece").collect():
        assert chunk.offset + chunk.length <= 8
        actual.setdefault(chunk.doc_id, []).extend(np.frombuffer(chunk.ids, "<u4"))
    assert actual == {
        doc_id: [*ids, 2]
        for doc_id, ids in encode_reference(BYTE_TOKENIZER, rows).items()
    }
