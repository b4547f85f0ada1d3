"""Check reports and their digests against reference implementations on the sample tables."""

from __future__ import annotations

from hashlib import sha256

import duckdb
import pytest

from repo_pulse.expected_sql import build_expected_sql
from repo_pulse.llm import queries
from tests.llm import brute_force
from tests.llm.corpora import to_multiset
from tests.support import diff_results


@pytest.fixture(scope="module")
def data_dir(sample_root) -> str:
    return str(sample_root / "sf0.001")


@pytest.fixture(scope="module")
def rows(spark, data_dir) -> list:
    return (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_vectors,
        queries.near_duplicate_groups,
        queries.repeated_passage_removal,
    ],
)
def test_report_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(build_expected_sql(query.__name__)).to_arrow_table()
    assert len(expected) > 0
    assert not diff_results(query(spark, sample_dir), expected)


def test_repeated_byte_removal(spark, data_dir, rows):
    assert to_multiset(queries.repeated_byte_removal(spark, data_dir)) == to_multiset(
        (doc_id, size, size - len(deduped), len(spans), sha256(deduped).hexdigest())
        for doc_id, size, spans, deduped in brute_force.without_repeated_bytes(
            rows, 200
        )
    )


def test_repeated_passage_removal(spark, data_dir, rows):
    assert to_multiset(
        queries.repeated_passage_removal(spark, data_dir)
    ) == to_multiset(
        (
            doc_id,
            size,
            sum(end - start for start, end in spans),
            sha256(deduped.encode()).hexdigest(),
        )
        for doc_id, size, spans, deduped in brute_force.deduplicate_passages(rows, 13)
    )


def test_personal_data_spans(spark, data_dir, rows):
    actual = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, data_dir).collect()
    }
    for doc_id, text in rows:
        spans = [":".join(map(str, span)) for span in brute_force.pattern_spans(text)]
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in brute_force.PATTERNS
        ]
        assert actual[doc_id][1:6] == (
            *counts,
            sha256(",".join(spans).encode()).hexdigest(),
        )
        assert set(spans) <= set(actual[doc_id].spans.split(","))
        assert any(map(str.isdigit, text)) or not actual[doc_id].spans


def test_benchmark_contamination(spark, data_dir, rows):
    items = [
        row.text.upper()
        for row in queries.read_table(spark, data_dir, "benchmark").collect()
    ]
    report = queries.benchmark_contamination(spark, data_dir).select(
        "doc_id", "contaminated"
    )
    expected = [
        (doc_id, any(item in text.upper() for item in items)) for doc_id, text in rows
    ]
    assert to_multiset(report) == to_multiset(expected)
