"""Tests for the quality classifier on held-out documents."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from repo_pulse.llm.quality import (
    Ftrl,
    QualitySettings,
    filter_by_quality,
    train_quality_model,
)
from repo_pulse.llm.queries import quality_scores, read_table
from repo_pulse.sources.tables import create_local_df
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    to_multiset,
    documents,
    make_edge_case_corpus,
    generate_text,
)


def make_labelled_rows() -> list[tuple]:
    """Generate documents where every fourth is synthetic junk: a table or one repeated word."""
    rng, rows = Random(14), []
    for i in range(400):
        text = generate_text(rng, rng.randint(20, 80))
        junk = text.replace(" ", " | ") if i % 8 else f"{text.split()[0]} " * 40
        rows.append((1000 + i, text if i % 4 else junk))
    return rows


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    train_labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(1000, 1300)]
    edge_case_labels = [
        (None, 0),
        (1301, None),
        (1001, 1),
        (77777, 0),
        (500, 1),
        (500, 0),
    ]
    docs = documents(spark, make_labelled_rows() + make_edge_case_corpus())
    settings = QualitySettings(max_examples=250, shard_examples=100)
    return train_quality_model(
        docs, labels(spark, train_labels + edge_case_labels), settings
    )


def test_filter_drops_held_out_junk_and_keeps_prose_unchanged(spark, model):
    held_out = make_labelled_rows()[300:]
    filtered_df = filter_by_quality(documents(spark, held_out), model, 0.3)
    assert to_multiset(filtered_df) == to_multiset(
        (*row, *CONFLICTING_COLUMNS) for row in held_out if row[0] % 4
    )


def test_score_depends_only_on_text(spark, model):
    rows = make_edge_case_corpus() + [
        (1, "end start"),
        (2, "start end"),
        (3, "end start"),
        (4, "start end"),
    ]
    scored = documents(spark, rows).select("text", model.score(spark)).collect()
    assert len(scored) == len(rows)
    assert all(0 <= score <= 1 for _, score in scored)
    assert len({(text or "", score) for text, score in scored}) == len(
        {t or "" for _, t in rows}
    )


@pytest.mark.parametrize("rows", [[], [(1, "text")]])
def test_scores_are_neutral_without_training_examples(spark, rows):
    docs = documents(spark, rows)
    model = train_quality_model(docs, labels(spark, []))
    assert [row[0] for row in docs.select(model.score(spark)).collect()] == [0.5] * len(
        rows
    )


def test_ftrl_update_matches_manual_calculation():
    optimizer = Ftrl(QualitySettings(hash_bits=2, alpha=1, beta=1, l1=0.2, l2=0.5))
    optimizer.learn(np.array([0, 1]), np.array([1.0, 0.2]), target=1)
    assert optimizer.weights(slice(None)) == pytest.approx(
        [(0.5 - 0.2) / (1 + 0.5 + 0.5), 0, 0, 0]
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    scores_df = quality_scores(spark, sample_dir).filter("held_out")
    labelled_df = scores_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
    positive_rate = dict(labelled_df.groupBy("quality").avg("predicted").collect())
    assert positive_rate[1] > 0.98
    assert positive_rate[0] < 0.2
