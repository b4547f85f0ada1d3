"""Test decontamination using injected benchmark items and a reference SimHash implementation."""

from __future__ import annotations

import math
from random import Random

import pytest

from repo_pulse.llm import decontamination
from repo_pulse.llm.decontamination import (
    build_contamination_report,
    drop_contaminated,
    find_benchmark_passages,
)
from repo_pulse.sources.tables import create_local_df
from tests.llm.brute_force import holds
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    to_multiset,
    documents,
    edited,
    make_edge_case_corpus,
    generate_text,
)


def benchmark(spark, rows):
    return create_local_df(spark, list(rows), "item_id long, text string")


def simhash(hashes: list[int]) -> int:
    votes = [hashes[i % len(hashes)] for i in range(decontamination.SIMHASH_VOTES)]
    bit_counts = (sum(vote >> bit & 1 for vote in votes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(votes)
    )


def test_flags_all_verbatim_copies_and_no_edge_case_rows(spark):
    rng = Random(9)
    items = [generate_text(rng, size) for size in (5, 11, 12, 20, 21, 37, 38, 90)]
    contaminated = [
        f"{generate_text(rng, padding)} {item.upper() if padding % 2 else item}!! {generate_text(rng, padding)}"
        for item in items
        for padding in range(9)
    ]
    contaminated += [f"{generate_text(rng, 20_000)}\n{items[0]}"]
    two_item_row = (None, f"{items[1]}, {items[2]}")
    rows = [
        *make_edge_case_corpus(),
        *enumerate(contaminated, start=1000),
        two_item_row,
        two_item_row,
    ]
    item_rows = [
        *enumerate(items),
        (0, items[0]),
        (20, None),
        (21, ""),
        (None, "one two"),
    ]
    docs_df = documents(spark, rows)
    report_df = build_contamination_report(
        docs_df, benchmark(spark, item_rows), index_entries=5000
    )
    assert to_multiset(report_df) == to_multiset(
        [(doc_id, False, 0, 0.0) for doc_id, _ in make_edge_case_corpus()]
        + [(1000 + i, True, 1, 1.0) for i in range(len(contaminated))]
        + [(None, True, 2, 1.0)] * 2
    )


def test_candidates_equal_fingerprints_within_hamming_radius(spark):
    item = [f"w{i}" for i in range(38)]
    texts = [
        [f"x{n}" if i == n % 31 else item[i] for i in range(31)] for n in range(150)
    ]
    vocabulary = [
        (word,) for word in {*item, *(word for text in texts for word in text)}
    ]
    vocabulary_df = create_local_df(spark, vocabulary, "word string")
    hashes = dict(vocabulary_df.selectExpr("word", "xxhash64(upper(word))").collect())
    fingerprints = [
        simhash([hashes[word] for word in item[i : i + 31]]) for i in range(8)
    ]
    expected_ids = {
        doc_id
        for doc_id, text in enumerate(texts)
        if any(
            (simhash([hashes[w] for w in text]) ^ fp).bit_count() <= 7
            for fp in fingerprints
        )
    }
    docs_df = documents(spark, list(enumerate(map(" ".join, texts))))
    matches_df = find_benchmark_passages(
        docs_df, benchmark(spark, [(1, " ".join(item))]), 0.0, radius=7
    )
    assert {row.doc_id for row in matches_df.collect()} == expected_ids
    assert 50 < len(expected_ids) < 150


def test_detects_edited_copies_with_high_recall_and_no_false_positives(spark):
    rng = Random(5)
    items = [generate_text(rng, rng.randint(6, 90)) for _ in range(40)]
    texts = [
        f"{generate_text(rng, n % 9)} {edited(rng, item, 1 + n % 3)} {generate_text(rng, n % 7)}"
        for n, item in enumerate(items * 10)
    ]
    expected_ids = {
        n for n, (text, item) in enumerate(zip(texts, items * 10)) if holds(text, item)
    }
    docs_df = documents(spark, list(enumerate(texts)))
    matches_df = find_benchmark_passages(docs_df, benchmark(spark, enumerate(items)))
    actual_ids = {row.doc_id for row in matches_df.collect()}
    assert actual_ids <= expected_ids
    assert len(actual_ids) >= 0.97 * len(expected_ids) > 100


def test_similarity_ignores_surrounding_words_but_penalizes_internal_edits(spark):
    item = [f"w{i}" for i in range(104)]
    texts = [
        item[:84],
        ["x", *item[:84], *"y" * 30],
        [*item[:50], "x", *item[51:]],
        item[:74],
    ]
    docs_df = documents(spark, list(enumerate(map(" ".join, texts))))
    report_df = build_contamination_report(
        docs_df, benchmark(spark, [(1, " ".join(item))])
    )
    similarities = [row.similarity for row in report_df.orderBy("doc_id").collect()]
    assert similarities == pytest.approx([0.8, 0.8, 95 / 105, 0])


def test_shingles_are_idf_weighted(spark):
    prefix = " ".join(f"s{i}" for i in range(13))
    items = [(1, f"{prefix} a"), (2, f"{prefix} b")]
    docs_df = documents(spark, [(7, f"{prefix} c")])
    matches = find_benchmark_passages(docs_df, benchmark(spark, items), 0.0).collect()
    common_weight = 9 * math.log(1 + 2 / 2)
    rare_weight = math.log(1 + 2 / 1)
    assert [row.similarity for row in matches] == [
        pytest.approx(common_weight / (common_weight + rare_weight))
    ] * 2


@pytest.mark.parametrize("items", [[], [(1, "a b c d e f")]])
def test_drop_contaminated_preserves_clean_rows(spark, items):
    clean_rows = [(1, "other words"), (2, None), (2, None), (None, "")]
    leaked_row = (1, "x a b c d e f")
    result_df = drop_contaminated(
        documents(spark, [*clean_rows, leaked_row]), benchmark(spark, items)
    )
    assert to_multiset(result_df) == to_multiset(
        (*row, *CONFLICTING_COLUMNS)
        for row in (clean_rows if items else [*clean_rows, leaked_row])
    )


def test_partial_shingle_at_text_boundary_is_not_flagged(spark):
    rows = [(1, "a b c d"), (2, "x y a b c d"), (3, "c d e f x y")]
    report_df = build_contamination_report(
        documents(spark, rows), benchmark(spark, [(1, "a b c d e f")])
    )
    assert to_multiset(report_df) == to_multiset(
        (doc_id, False, 0, 0.0) for doc_id, _ in rows
    )


def test_empty_input_returns_no_rows(spark):
    benchmark_df = benchmark(spark, [(1, "a b c d e f")])
    assert (
        build_contamination_report(documents(spark, []), benchmark_df).collect() == []
    )
