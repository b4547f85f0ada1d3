"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import re
from random import Random

import pytest

from repo_pulse.llm.jaccard import (
    TILE_SETS,
    choose_heavy_light_boundary,
    drop_near_duplicates,
    find_similarity_groups,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    to_multiset,
    documents,
    edited,
    make_edge_case_corpus,
    generate_text,
)
from tests.support import get_physical_plan


def test_handles_edge_cases_multi_tile_groups_and_threshold_boundary(spark):
    rng = Random(5)
    base_text = generate_text(rng, 60)
    words = [f"w{i}" for i in range(104)]
    near_duplicates = [
        edited(rng, base_text, rng.randint(1, 2)) for _ in range(2 * TILE_SETS)
    ]
    prefixes = [" ".join(words[:size]) for size in (104, 79, 61, 46)]
    rows = make_edge_case_corpus() + list(
        enumerate(prefixes + near_duplicates, start=1000)
    )
    actual = find_similarity_groups(documents(spark, rows)).collect()
    assert to_multiset(actual) == to_multiset(brute_force.jaccard_groups(rows, 75, 5))
    components = {row.doc_id: row.component_id for row in actual}
    assert [components[doc_id] for doc_id in range(1000, 1004)] == [
        1000,
        1000,
        1000,
        1003,
    ]


@pytest.mark.parametrize("boundary", [0, 4, 100])
def test_results_are_independent_of_heavy_light_boundary(spark, boundary):
    rng = Random(6)
    vocabulary = [f"w{i}" for i in range(24)]
    rows = [
        (n, " ".join(rng.sample(vocabulary, rng.randint(1, 9)))) for n in range(150)
    ]
    result_df = find_similarity_groups(
        documents(spark, rows), 50, shingle_words=1, boundary=boundary
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force.jaccard_groups(rows, 50, 1)
    )


def test_heavy_light_boundary_compares_subset_and_scan_costs():
    assert (
        choose_heavy_light_boundary(
            [(2, 10, 500.0), (4, 10, 50.0), (5, 10, 900.0), (30, 10, 99.0)]
        )
        == 5
    )
    assert (
        choose_heavy_light_boundary([(9, 10, 20.0)])
        == choose_heavy_light_boundary([])
        == 0
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    text = generate_text(Random(7), 80)
    other_text = generate_text(Random(8), 80)
    expected_rows = [(2, text), (2, other_text), (7, None), (8, ""), (None, "alone")]
    rows = [*expected_rows, (2, text), (5, f"{text} more"), (None, text)]
    result_df = drop_near_duplicates(documents(spark, rows))
    assert to_multiset(result_df) == to_multiset(
        (*row, *CONFLICTING_COLUMNS) for row in expected_rows
    )


def test_unique_rows_skip_aggregation_sort_and_shuffle(spark):
    result_df = drop_near_duplicates(
        documents(spark, [(1, "a b"), (2, "A B"), (3, "c")])
    )
    assert sorted(row.doc_id for row in result_df.collect()) == [1, 3]
    final_plan = get_physical_plan(result_df).partition("== Initial Plan ==")[0]
    assert not re.search(r"Aggregate|Sort|ShuffleQueryStage", final_plan)


def test_empty_input_returns_no_rows(spark):
    assert find_similarity_groups(documents(spark, [])).collect() == []
