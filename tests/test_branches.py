"""Tests for branch metrics in commit histories and contributor migration between repositories."""

from __future__ import annotations

from random import Random

from repo_pulse.analytics.queries import contributor_migration, pull_request_lead_time
from repo_pulse.operators.forks import measure_branches
from repo_pulse.sources.tables import create_local_df
from tests import brute_force
from tests.builders import at, commit, item, row, user
from tests.support import tuples


def test_branches_match_brute_force_on_trees_cycles_and_broken_histories(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "64"})
    rng, num_nodes = Random(3), 150
    parent_fns = [
        lambda n: n - 1,
        lambda n: n // 2,
        lambda n: n - rng.randint(1, 4),
        lambda n: rng.randrange(num_nodes + 3),
        lambda n: (n + 3) % num_nodes,
        lambda n: (n + 1) % 40,
        lambda n: rng.choice([n - 1] * 20 + [n, None]),
    ]
    parents = {
        (scope, str(n)): None if (parent := parent_fn(n)) is None else str(parent)
        for scope, parent_fn in enumerate(parent_fns)
        for n in range(num_nodes)
    }
    values = {node: rng.choice([None, rng.randrange(1000)]) for node in parents}
    endpoints = [*map(str, range(-1, num_nodes)), None]
    pairs = [
        (s, n, *rng.choices(endpoints, k=2))
        for s in range(len(parent_fns))
        for n in range(300)
    ]
    edges = [
        (*node, parent, int(node[1]), values[node]) for node, parent in parents.items()
    ]

    expected = []
    for scope, pair_id, trunk, tip in pairs:
        if (branch := brute_force.branch(parents, scope, trunk, tip)) is not None:
            non_null_values = [
                values[scope, node]
                for node in branch
                if values[scope, node] is not None
            ]
            expected.append(
                (scope, pair_id, len(branch), min(non_null_values, default=None))
            )
    edge_schema = "scope long, node string, parent string, position int, value int"
    pair_schema = "scope long, pair int, trunk string, tip string"
    actual = measure_branches(
        create_local_df(spark, edges, edge_schema),
        create_local_df(spark, pairs, pair_schema),
    )
    assert tuples(actual) == expected
    assert 1000 < len(expected) < len(pairs)


def test_lead_time_starts_at_earliest_branch_commit(spark, data):
    commits = [
        commit("root", "2025-01-01"),
        commit("main", "2025-01-02", parents=("root",)),
        commit("work", "2025-01-04", parents=("root",)),
        commit("rebased", "2025-01-03 00:30", parents=("work",)),
        commit("merge", "2025-01-05", parents=("main", "rebased")),
        commit("behind", parents=("merge", "main")),
        commit("orphan", parents=("never loaded",)),
        commit("gap", parents=("main", "orphan")),
        commit("both lost", parents=("never loaded", "never loaded")),
    ]
    shas = ["merge", "behind", "gap", "both lost", "main", "MERGE", None]
    merged_prs = [
        item(n, merged_at="2025-01-05", merge_commit_sha=s)
        for n, s in enumerate(shas, 1)
    ]
    extra_rows = [
        row({**merged_prs[0], "id": 8}, repo=2),
        row(item(9, merge_commit_sha="merge")),
    ]
    data_dir = data(
        raw_commits=[*map(row, commits)],
        raw_pull_requests=[*map(row, merged_prs), *extra_rows],
    )
    assert tuples(pull_request_lead_time(spark, data_dir)) == [
        ("1", 1, "branch", 2, at("2025-01-03 00:30"), 47),
        ("2", 1, "branch", 0, None, None),
        ("3", 1, "broken", None, None, None),
        ("4", 1, "broken", None, None, None),
        ("5", 1, "single", None, None, None),
        ("6", 1, "unmatched", None, None, None),
        ("7", 1, "unmatched", None, None, None),
        ("8", 2, "unmatched", None, None, None),
    ]


def test_migration_classifies_contributors_once_and_breaks_ties_by_lowest_repo_id(
    spark, data
):
    contributor_histories = [
        (user(1), [1], [1, 7]),
        (user(2), [1, 2], [5, 6, 7]),
        (user(3), [1], [6, 7]),
        (user(4), [1, 3], [3]),
        (user(5), [1], []),
        (user(6, kind="Bot"), [1, 4], [7]),
    ]
    commits = [
        row(commit(f"{author['id']} {repo} {ts}", ts, author), repo=repo)
        for author, *repos_by_year in contributor_histories
        for ts, repos in zip(("2024-12-31 23:59:59", "2025-01-01"), repos_by_year)
        for repo in repos
    ]
    assert tuples(contributor_migration(spark, data(raw_commits=commits))) == [
        (1, 5, 1, 2, 1, 1, 6, 2),
        (2, 1, 0, 1, 0, 0, 5, 1),
        (3, 1, 1, 0, 0, 0, None, 0),
    ]
