"""Test PII pattern matching, tagging and redaction. All personal data here is synthetic."""

from __future__ import annotations

from itertools import product
from random import Random

import numpy as np
import pytest

from repo_pulse.llm.crf import Crf, PackedSequences
from repo_pulse.llm.pii import (
    find_personal_data,
    find_pattern_spans,
    redact,
    train_tagger,
)
from repo_pulse.llm.pii_examples import EXAMPLE_SCHEMA, generate_seed_examples
from repo_pulse.sources.tables import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    to_multiset,
    documents,
    make_edge_case_corpus,
)


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_seed_examples(spark))


def test_pattern_spans_match_brute_force():
    rng = Random(15)
    parts = [
        *"@@..--  ++()a_\n",
        "b.c",
        "1",
        "25",
        "256",
        "007",
        "1.2.3",
        "4111",
        "0000 0000",
    ]
    texts = ["".join(rng.choices(parts, k=25)) for _ in range(20_000)]
    kinds = set()
    for text in texts:
        spans = sorted(find_pattern_spans(text.encode()), key=lambda span: span[1])
        assert spans == brute_force.pattern_spans(text)
        kinds.update(kind for kind, _, _ in spans)
    assert kinds == {"email", "ip", "card", "phone"}


def test_patterns_avoid_catastrophic_backtracking():
    text = b"a" * 10**6 + b"@ " + b"7" * 10**6 + b".1.1.1 +1" + b" " * 10**6
    assert not list(find_pattern_spans(text))


def test_preserves_all_pattern_spans_in_edge_case_rows(spark, tagger):
    pii_text = "né 🙂 ana.9@mail.example.com, 10.0.0.256 10.0.0.7\n+0000 0000 0000 4111111111111112"
    rows = [
        *make_edge_case_corpus(),
        (1, pii_text),
        (None, f"{'long ' * 30_000}+0000 0000 0000 x"),
    ]
    actual = find_personal_data(documents(spark, rows), tagger).collect()
    pattern_matches = [
        (row.doc_id, [s[:3] for s in row.spans if s.by_pattern]) for row in actual
    ]
    assert to_multiset(pattern_matches) == to_multiset(
        (row[0], brute_force.pattern_spans(row[1])) for row in rows
    )
    assert sum(bool(row.spans) for row in actual) == 2


def test_redacts_pii_beyond_patterns_and_preserves_other_text(spark, tagger):
    expected_redactions = {
        "ask Dr. Vela Ortun about it": "ask Dr. [NAME] about it",
        "für mich: call (415) 555-0132, or a@b.example.": "für mich: call [PHONE], or [EMAIL].",
        "write to vela [at] mail [dot] org today": "write to [EMAIL] today",
        'set token = "' + "0b96a8c8d7" * 4 + '" here': 'set token = "[SECRET]" here',
        "it is +0000 0000 0000": "it is [PHONE]",
    }
    clean_texts = [
        "In 2019 we sold 1,250 units of version 2.0.1 for $30.",
        "Of " * 900,
        None,
        "",
    ]
    cases = list({**expected_redactions, **dict(zip(clean_texts, clean_texts))}.items())
    result_df = redact(
        documents(spark, [(n, text) for n, (text, _) in enumerate(cases)]), tagger
    )
    assert to_multiset(result_df) == to_multiset(
        (n, text, *CONFLICTING_COLUMNS) for n, (_, text) in enumerate(cases)
    )


def test_precision_and_recall_on_held_out_examples(spark, tagger):
    examples = generate_seed_examples(spark, count=600, seed=1).collect()
    docs_df = documents(
        spark, [(doc_id, row.text) for doc_id, row in enumerate(examples)]
    )
    rows = find_personal_data(docs_df, tagger).collect()
    predicted_spans = {(row.doc_id, *span[:3]) for row in rows for span in row.spans}
    tagger_spans = {
        (row.doc_id, *span[:3])
        for row in rows
        for span in row.spans
        if not span.by_pattern
    }
    true_spans = {
        (doc_id, *span) for doc_id, row in enumerate(examples) for span in row.spans
    }
    assert len(predicted_spans & true_spans) > 0.9 * len(true_spans)
    assert len(tagger_spans & true_spans) > 0.9 * len(tagger_spans)


def test_handles_empty_input_and_empty_training_set(spark):
    untrained = train_tagger(generate_seed_examples(spark, count=0))
    assert find_personal_data(documents(spark, []), untrained).collect() == []
    assert (
        redact(documents(spark, [(1, "Mr. A a@b.c")]), untrained).first().text
        == "Mr. A [EMAIL]"
    )


def test_training_ignores_incomplete_spans_and_clips_out_of_range_spans(spark):
    def train_with_spans(*spans):
        annotations = [
            span and dict(zip(("kind", "start", "end"), span)) for span in spans
        ]
        negative_examples = [(f"plain words {i}", None) for i in range(4)]
        rows = [("Vela", annotations), (None, annotations), *negative_examples]
        return train_tagger(create_local_df(spark, rows, EXAMPLE_SCHEMA))

    model = train_with_spans(
        None, (None, 0, 4), ("ip", None, 4), ("ip", 0, None), ("name", -99, 99)
    )
    assert np.allclose(
        model.emissions, train_with_spans(("name", 0, 4)).emissions, atol=1e-3
    )
    with pytest.raises(ValueError, match="'street' is not one of"):
        train_with_spans(("street", 0, 4))


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(16)
    lengths = np.array([3, 1, 5, 2, 5])
    model = Crf(rng.normal(size=(9, 3)), rng.normal(size=(3, 3)))
    features = rng.integers(0, 9, (2, lengths.sum()))
    expected_tags = []
    expected_unary = []
    expected_pairwise = np.zeros((3, 3))
    for scores in np.split(
        model.emissions[features].sum(axis=0), np.cumsum(lengths)[:-1]
    ):
        paths = np.array(list(product(range(3), repeat=len(scores))))
        emission_totals = scores[np.arange(len(scores)), paths].sum(axis=1)
        probs = np.exp(
            emission_totals + model.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        probs /= probs.sum()
        expected_tags += paths[probs.argmax()].tolist()
        expected_unary += list(np.tensordot(probs, np.eye(3)[paths], 1))
        np.add.at(expected_pairwise, (paths[:, :-1], paths[:, 1:]), probs[:, None])
    sequences = PackedSequences(lengths)
    actual_unary, actual_pairwise = model.marginals(
        features[:, sequences.order], sequences
    )
    assert model.decode(features, lengths).tolist() == expected_tags
    assert actual_unary == pytest.approx(np.array(expected_unary)[sequences.order])
    assert actual_pairwise == pytest.approx(expected_pairwise)
