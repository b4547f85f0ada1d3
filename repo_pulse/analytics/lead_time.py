"""Lead time from a branch's first commit to its merge, including work done before review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from repo_pulse.analytics.networks import HISTORY_FIELDS, HISTORY_EDGE_COLUMNS
from repo_pulse.functions.payload import element_text
from repo_pulse.functions.periods import elapsed_hours
from repo_pulse.operators.forks import measure_branches
from repo_pulse.sources.storage import materialize, resolve_work_folder

# Commit fields that ``compute_lead_times`` needs in addition to the staged columns.
BRANCH_FIELDS = {
    **HISTORY_FIELDS,
    "second_parent_sha": element_text("parents", 1, "sha"),
}


def compute_lead_times(pull_requests: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the branch commit count and lead time in hours for each merged pull request.

    The branch is the first-parent history of the merge commit's second parent, back to where it
    meets the history of the first parent. Metrics are only populated for status ``branch``. The
    other statuses mean that the merge commit was not loaded (``unmatched``), has fewer than two
    parents (``single``), or that the histories never converge (``broken``).
    """
    edges = commits.selectExpr(
        *HISTORY_EDGE_COLUMNS,
        "authored_at AS value",
        "second_parent_sha",
        "is_merge_commit",
    )
    edges = materialize(edges, resolve_work_folder(commits.sparkSession, "history"))
    parent_pairs = edges.filter("is_merge_commit").selectExpr(
        "scope", "node AS pair", "parent AS trunk", "second_parent_sha AS tip"
    )
    branch_metrics = measure_branches(
        edges.drop("second_parent_sha", "is_merge_commit"), parent_pairs
    )
    status = "CASE WHEN length >= 0 THEN 'branch' WHEN is_merge_commit THEN 'broken' ELSE 'single'"
    merges = (
        edges.withColumnRenamed("node", "pair")
        .join(branch_metrics, ["scope", "pair"], "left")
        .selectExpr(
            "scope AS repo_id",
            "pair AS merge_commit_sha",
            f"{status} END AS status",
            "length AS branch_commits",
            "least AS first_authored_at",
        )
    )
    return (
        pull_requests.filter("is_merged")
        .join(merges, ["repo_id", "merge_commit_sha"], "left")
        .select(
            "record_id",
            "repo_id",
            expr("coalesce(status, 'unmatched') AS status"),
            "branch_commits",
            "first_authored_at",
            elapsed_hours("first_authored_at", "merged_at").alias("lead_time_hours"),
        )
    )
