"""Compare the generic operators with brute-force implementations."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import accumulate, combinations
from random import Random

import pytest
from pyspark.sql.functions import count, expr

from repo_pulse.operators import ranking
from repo_pulse.operators.chains import find_chain_roots
from repo_pulse.operators.components import connected_components
from repo_pulse.operators.frames import fill_missing_rows
from repo_pulse.operators.overlap import find_overlapping_sets
from repo_pulse.operators.sequences import with_previous
from repo_pulse.sources.tables import create_local_df
from tests import brute_force
from tests.support import tuples

ARROW_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture(scope="module")
def weights() -> dict[int, dict[str, int]]:
    rng = Random(3)
    sizes = [1, 2, 5, 40, 300]
    return {
        group: {
            str(rng.randrange(10**5)): rng.choice([1, 1, 2, 4, 50]) for _ in range(size)
        }
        for group, size in enumerate(sizes)
    } | {9: {"a": 4, "b": 4, "c": 1, "d": 1}}


def members(spark, weights):
    rows = [
        (group, *member)
        for group, member_weights in weights.items()
        for member in member_weights.items()
    ]
    return create_local_df(spark, rows, "team int, name string, weight bigint")


def needed(counts, percent):
    running_totals = list(accumulate(sorted(counts, reverse=True)))
    return next(
        n
        for n, total in enumerate(running_totals, 1)
        if 100 * total >= percent * running_totals[-1]
    )


def test_count_covering_members(spark, weights):
    percents = [1, 50, 80, 100]
    result_df = ranking.count_covering_members(
        members(spark, weights), ["team"], "weight", percents
    )
    assert tuples(result_df) == [
        (
            group,
            percent,
            sum(member_weights.values()),
            len(member_weights),
            needed(member_weights.values(), percent),
        )
        for group, member_weights in weights.items()
        for percent in percents
    ]


def test_rank_covering_members(spark, weights):
    expected = []
    for group, member_weights in weights.items():
        ranked_members = sorted(
            member_weights, key=lambda name: (-member_weights[name], name)
        )
        covering_members = ranked_members[: needed(member_weights.values(), 80)]
        expected += [
            (group, name, rank) for rank, name in enumerate(covering_members, 1)
        ]
    result_df = ranking.rank_covering_members(
        members(spark, weights), ["team"], "name", "weight", 80
    )
    assert tuples(result_df, "team", "name", "rank") == sorted(expected)


def test_exact_percentile(spark, weights):
    histogram_df = (
        members(spark, weights).groupBy("team", "weight").agg(count("*").alias("size"))
    )
    ranked_df = ranking.with_positions(histogram_df, ["team"], "weight")
    assert tuples(
        ranked_df.groupBy("team").agg(ranking.exact_percentile("weight", 75))
    ) == [
        (
            group,
            sorted(member_weights.values())[math.ceil(len(member_weights) * 3 / 4) - 1],
        )
        for group, member_weights in weights.items()
    ]


def test_with_previous_crosses_bucket_boundaries_and_preserves_nulls(spark):
    rng = Random(5)
    series = {
        key: sorted(rng.sample(range(200), size)) for key, size in enumerate([1, 3, 90])
    }
    rows = [
        (key, step, rng.choice(["a", "b", None]))
        for key in series
        for step in series[key]
    ]
    expected = [
        (*current, previous[2] if previous and previous[0] == current[0] else None)
        for previous, current in zip([None, *rows], rows)
    ]
    df = create_local_df(spark, rows, "key int, step int, value string")
    result_df = with_previous(df, "key", "step", expr("step div 10"), "value", "before")
    assert tuples(result_df) == expected


def test_fill_missing_rows_adds_missing_names_per_key(spark):
    df = create_local_df(
        spark, [(1, "a", 5), (2, None, None)], "key int, name string, n int"
    )
    assert tuples(fill_missing_rows(df, ["key"], "name", ["a", "b"])) == [
        (1, "a", 5),
        (1, "b", None),
        (2, "a", None),
        (2, "b", None),
    ]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(8)
    path = rng.sample(range(1000, 1300), 300)
    edges = list(zip(path, path[1:])) + [(5000, leaf) for leaf in range(5001, 5200)]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(150)] * 2 + [
        (9, 9)
    ]
    nodes_by_component = defaultdict(set)
    edges_df = create_local_df(spark, edges, "a int, b int")
    for node, component in tuples(connected_components(edges_df)):
        nodes_by_component[component].add(node)
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    expected = brute_force.components(edge for edge in edges if edge[0] != edge[1])
    assert {frozenset(nodes) for nodes in nodes_by_component.values()} == set(
        expected.values()
    )


@pytest.mark.parametrize("batch_rows", [5, 10_000])
def test_chain_roots_with_missing_parents_cycles_and_random_positions(
    spark, configure, batch_rows
):
    configure({ARROW_BATCH_SIZE_SETTING: batch_rows})
    rng = Random(13)
    parents = {(1, f"n{n}"): f"n{n - 1}" if n else None for n in range(400)}
    parents |= {(2, f"n{n}"): f"n{rng.randrange(130)}" for n in range(120)}
    parents |= {(3, f"n{n}"): f"n{(n + 1) % 37}" for n in range(60)}
    parents |= {(4, "self"): "self", (4, "alone"): None, (4, "n1"): "n0"}
    rows = [
        (*node, parents[node], rng.choice([None, rng.random()])) for node in parents
    ]
    edges_df = create_local_df(
        spark, rows, "scope bigint, node string, parent string, position double"
    )
    assert tuples(find_chain_roots(edges_df)) == sorted(
        (*node, *brute_force.find_chain_root(parents, node)) for node in parents
    )


@pytest.mark.parametrize("sets_per_block", [3, 1000])
def test_overlapping_sets_with_skewed_membership(spark, sets_per_block):
    rng = Random(21)
    sets = {
        n: {f"m{rng.randrange(25)}" for _ in range(rng.randrange(6))} for n in range(60)
    }
    for n in sets:
        sets[n] |= {
            name for name, step in [("everywhere", 1), ("often", 3)] if n % step == 0
        }
    rows = [(n, member) for n in sets for member in sets[n]]
    memberships_df = create_local_df(spark, rows, "set_id bigint, member string")
    assert tuples(find_overlapping_sets(memberships_df, sets_per_block)) == [
        (a, b, len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))
        for a, b in combinations(sets, 2)
        if len(sets[a] & sets[b]) >= 2
    ]
