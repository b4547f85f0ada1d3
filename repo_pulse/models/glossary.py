"""Descriptions of the published columns, stored in the warehouse as column comments."""

from __future__ import annotations

COLUMN_DESCRIPTIONS = {
    "additions": "Lines added.",
    "author_id": "The host's id of the author's account. It survives renames.",
    "author_login": "The author's login, as last seen.",
    "authored_at": "When the commit was written.",
    "avg_cycle_time_hours": "The mean of the whole hours from opening to merging.",
    "batch_id": "The UUID of the loader run that stored the row.",
    "changed_files": "Files changed.",
    "closed_at": "When it was closed; null while it is open.",
    "closed_count": "Issues closed in the month, whenever they were opened.",
    "closed_to_opened_ratio": "Closed by opened. Above 1 the backlog shrank; null if none opened.",
    "comment_count": "Comments on the issue.",
    "commit_count": "The pull request's commits; null where the host did not report it.",
    "commit_sha": "The commit's hash.",
    "contributor_count": "Accounts with a commit or pull request here, bots included.",
    "contributors_for_80pct": "The fewest authors who reach the concentration threshold.",
    "created_at": "When it was opened.",
    "cycle_time_hours": "Whole hours from opening to merging; null unless merged.",
    "cycle_time_mom_change": "The mean cycle time minus that of the previous row.",
    "data": "The whole payload as JSON text.",
    "days_in_month": "The length of the month in days.",
    "deletions": "Lines removed.",
    "details_status": "Whether the sizes are fresh, stale (older than the record) or missing.",
    "first_activity_at": "The earliest commit, pull request or issue.",
    "first_contribution_at": "The earliest commit or pull request.",
    "full_name": "Owner and name; null if the repository is not listed.",
    "is_active": "Whether the last contribution lies within the activity window.",
    "is_archived": "Whether the repository is closed for changes.",
    "is_bot": "Whether the account's type or login marks it as automated; null if unknown.",
    "is_closed": "Whether the issue has a closing time.",
    "is_code_contributor": "Whether the account has a commit or pull request.",
    "is_draft": "Whether the pull request was a draft when last loaded; null if unknown.",
    "is_merge_commit": "Whether the commit has more than one parent; null if unknown.",
    "is_merged": "Whether the pull request has a merge time.",
    "issue_count": "Its number of issues.",
    "issue_number": "The issue's number within its repository, as text.",
    "labels": "The issue's labels as compact JSON.",
    "last_activity_at": "The latest commit, pull request or issue.",
    "last_contribution_at": "The latest commit or pull request.",
    "lines_changed": "Lines added plus lines removed.",
    "loaded_at": "When the run that stored the row began.",
    "main_language": "The repository's main programming language, if known.",
    "merge_commit_sha": "The commit that merged the pull request, or else a trial merge.",
    "merge_rate": "The share of the author's pull requests that were merged.",
    "merged_at": "When the pull request was merged; null unless it was.",
    "merged_prs": "The author's merged pull requests, without drafts.",
    "month": "The first instant of the month in UTC.",
    "open_issues": "Issues whose state is open.",
    "open_prs": "Pull requests whose state is open.",
    "opened_count": "Issues opened in the month.",
    "partition_day": "The first day of the month that partitions the table; null if undated.",
    "pr_count": "Its number of pull requests, drafts included.",
    "pr_number": "The pull request's number within its repository, as text.",
    "previous_month": "The first instant of the month before.",
    "quarter": "The first instant of the quarter in UTC.",
    "ratio_mom_change": "The closing ratio minus that of the previous row.",
    "record_id": "The commit's hash, or the host's id of the record; unique across repositories.",
    "repo_id": "The id of the repository.",
    "resolution_time_hours": "Whole hours from opening to closing; null while it is open.",
    "state": "Open or closed, as the host reports it.",
    "title": "The issue's title.",
    "total_contributors": "Authors with a merged pull request in the quarter.",
    "total_issues_opened": "Issues that the author opened.",
    "total_merged_prs": "Pull requests merged in the month, without drafts and bots.",
    "total_prs": "The author's pull requests, without drafts.",
    "total_quarter_prs": "Pull requests merged in the quarter, without drafts and bots.",
    "updated_at": "When the host last changed it.",
    "valid_from": "The load that first showed this version.",
    "valid_to": "The load that first showed the next version; null for the last.",
    "version_no": "The version's number within its issue, from 1.",
    "year": "The calendar year.",
}


def _describe_record_columns(record_type: str, id_description: str) -> dict[str, str]:
    return {
        "record_id": id_description,
        "repo_id": f"The id of the repository that the {record_type} belongs to.",
        "author_id": f"The host's id of the account that wrote the {record_type}; null if it has none.",
        "author_login": f"That account's login when the {record_type} was last loaded.",
    }


_COMMIT_DESCRIPTIONS = _describe_record_columns("commit", "The commit's hash.")
_PULL_REQUEST_DESCRIPTIONS = _describe_record_columns(
    "pull request", "The host's id of the pull request, not its number."
)
_ISSUE_DESCRIPTIONS = _describe_record_columns(
    "issue", "The host's id of the issue, not its number."
)
_ACCOUNT_DESCRIPTIONS = {
    "author_id": "The host's id of the account. It survives renames.",
    "author_login": "The login on the account's latest record.",
    "is_bot": "Whether any of the account's records marks it as automated; null if unknown.",
}

# Per-relation overrides for columns whose meaning differs from ``COLUMN_DESCRIPTIONS``.
DESCRIPTIONS_BY_RELATION = {
    **{f"{prefix}_commits": _COMMIT_DESCRIPTIONS for prefix in ("raw", "stg")},
    **{
        f"{prefix}_pull_requests": _PULL_REQUEST_DESCRIPTIONS
        for prefix in ("raw", "stg", "int", "fact")
    },
    **{
        f"{prefix}_issues": _ISSUE_DESCRIPTIONS
        for prefix in ("raw", "stg", "int", "fact")
    },
    "dim_contributors": _ACCOUNT_DESCRIPTIONS,
    "dim_users": {
        **_ACCOUNT_DESCRIPTIONS,
        "commit_count": "Commits that the account wrote; 0 if none.",
        "pr_count": "Pull requests that the account opened, drafts included.",
        "issue_count": "Issues that the account opened.",
    },
    "dim_repositories": {
        "commit_count": "The repository's loaded commits; 0 if none.",
        "last_contribution_at": "The latest commit or pull request that is not dated ahead.",
    },
    "fact_pull_requests_monthly": {
        "avg_cycle_time_hours": "The mean whole hours from opening to merging, of its merges.",
    },
    "mart_contributor_activity": {
        "avg_cycle_time_hours": "The mean whole hours to merge of the author's pull requests.",
    },
}
