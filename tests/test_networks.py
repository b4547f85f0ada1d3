"""Compare the graph queries with brute-force results over records staged by DuckDB."""

from __future__ import annotations

from collections import Counter

import pytest

from repo_pulse.analytics import queries
from tests import brute_force
from tests.support import run_reference_sql, tuples


@pytest.fixture(params=["sample_dir", "messy_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def commits(data_dir, *columns):
    rows = tuples(run_reference_sql("code_contributions", data_dir), "entity", *columns)
    return [row[1:] for row in rows if row[0] == "commits"]


def test_identity_groups(spark, data_dir):
    identities = [
        (email or "", account)
        for email, account in commits(data_dir, "email", "author_id")
    ]
    edge_counts = Counter(
        (email.strip(" ").lower(), account)
        for email, account in identities
        if email.strip()
    )
    components = brute_force.components(
        (
            ("email", email),
            ("account", account) if account is not None else ("email", email),
        )
        for email, account in edge_counts
    )
    expected = set()
    for email, _ in edge_counts:
        emails = [name for kind, name in components["email", email] if kind == "email"]
        accounts = [
            name for kind, name in components["email", email] if kind == "account"
        ]
        resolved_account = accounts[0] if len(accounts) == 1 else None
        expected.add(
            (
                email,
                min(emails),
                len(emails),
                len(accounts),
                resolved_account,
                edge_counts[email, None],
            )
        )
    assert tuples(queries.contributor_identity_groups(spark, data_dir)) == sorted(
        expected
    )


def test_communities(spark, data_dir):
    contributions = set(
        tuples(
            run_reference_sql("code_contributions", data_dir),
            "repo_id",
            "author_id",
            "by_human",
        )
    )
    components = brute_force.components(
        (repo, author if is_human else repo) for repo, author, is_human in contributions
    )
    expected = set()
    for repo, _, _ in contributions:
        repos = [node for node in components[repo] if isinstance(node, int)]
        expected.add((repo, min(repos), len(repos), len(components[repo]) - len(repos)))
    assert tuples(queries.repo_communities(spark, data_dir)) == sorted(expected)


def test_history_depth(spark, data_dir):
    rows = commits(data_dir, "repo_id", "record_id", "first_parent")
    parents = {(repo, sha): parent for repo, sha, parent in rows}
    expected = [
        (sha, repo, *brute_force.find_chain_root(parents, (repo, sha)))
        for repo, sha in parents
    ]
    assert tuples(queries.commit_history_depth(spark, data_dir)) == sorted(expected)
