"""Graph analyses of accounts, repositories and commits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, count_distinct, expr

from repo_pulse.functions.payload import element_text, text, time
from repo_pulse.operators.chains import find_chain_roots
from repo_pulse.operators.components import with_components
from repo_pulse.operators.frames import join_totals, union_all
from repo_pulse.operators.overlap import find_overlapping_sets
from repo_pulse.sources.storage import materialize, resolve_work_folder

# Commit fields that ``resolve_identity_groups`` and ``compute_history_depth`` need in addition to
# the staged columns.
IDENTITY_FIELDS = {"author_email": text("commit.author.email")}
HISTORY_FIELDS = {
    "first_parent_sha": element_text("parents", 0, "sha"),
    "committed_at": time("commit.committer.date"),
}
# Maps commits with those fields to the edge schema that ``operators.chains`` traverses.
HISTORY_EDGE_COLUMNS = (
    "repo_id AS scope",
    "record_id AS node",
    "first_parent_sha AS parent",
    "committed_at AS position",
)


def resolve_identity_groups(commits: DataFrame) -> DataFrame:
    """Map each email to its connected component of emails and accounts, linked by commits.

    If a group has exactly one account, its commits with no account can be attributed to it.
    """
    edges = (
        commits.selectExpr("lower(trim(author_email)) AS email", "author_id")
        .filter("email != ''")
        .groupBy("email", "author_id")
        .agg(count("*").alias("commits"))
    )
    edges = with_components(edges, member="email", tie="author_id")
    groups = edges.groupBy("component").agg(
        F.min("email").alias("group_email"),
        count_distinct("email").alias("group_emails"),
        count_distinct("author_id").alias("group_accounts"),
        expr("if(min(author_id) = max(author_id), min(author_id), NULL) AS author_id"),
    )
    emails = edges.groupBy("component", "email").agg(
        expr("sum(if(author_id IS NULL, commits, 0)) AS unmatched_commits")
    )
    return join_totals(emails, groups, "component").select(
        "email",
        "group_email",
        "group_emails",
        "group_accounts",
        "author_id",
        "unmatched_commits",
    )


def find_communities(contributions: DataFrame) -> DataFrame:
    """Map each repository to its connected component, linked by shared human contributors."""
    edges = with_components(
        _get_contributors_by_repository(contributions), member="repo_id", tie="person"
    )
    totals = edges.groupBy("component").agg(
        F.min("repo_id").alias("community_id"),
        count_distinct("repo_id").alias("community_repos"),
        count_distinct("person").alias("community_people"),
    )
    repositories = edges.select("component", "repo_id").distinct()
    return join_totals(repositories, totals, "component").drop("component")


def compute_contributor_overlap(contributions: DataFrame) -> DataFrame:
    """Compute the Jaccard index for repository pairs that share at least two human contributors."""
    contributors = _get_contributors_by_repository(contributions).filter(
        "person IS NOT NULL"
    )
    return find_overlapping_sets(contributors.toDF("set_id", "member")).selectExpr(
        "set_a AS repo_a",
        "set_b AS repo_b",
        "shared AS shared_people",
        "size_a AS people_a",
        "size_b AS people_b",
        "shared / (size_a + size_b - shared) AS jaccard",
    )


def compute_history_depth(commits: DataFrame) -> DataFrame:
    """Compute each commit's first-parent root and depth, and flag histories that end in a gap."""
    return find_chain_roots(commits.selectExpr(*HISTORY_EDGE_COLUMNS)).selectExpr(
        "node AS record_id",
        "scope AS repo_id",
        "root AS root_id",
        "depth",
        "is_cut AS ends_in_gap",
    )


def _get_contributors_by_repository(contributions: DataFrame) -> DataFrame:
    """Return one row per ``repo_id`` and account. ``person`` is its id if human, otherwise null."""
    accounts = contributions.groupBy("repo_id", "author_id").agg(
        bool_or("is_bot").alias("is_bot")
    )
    accounts = materialize(
        accounts, resolve_work_folder(contributions.sparkSession, "accounts")
    )
    human_flags = accounts.groupBy("author_id").agg(
        expr("NOT bool_or(is_bot) AS is_human")
    )
    account_dfs = [
        join_totals(accounts, human_flags, "author_id"),
        accounts.filter("author_id IS NULL"),
    ]
    return union_all(account_dfs).selectExpr(
        "repo_id", "if(is_human, author_id, NULL) AS person"
    )
