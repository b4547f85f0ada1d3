-- Every value that a declared test looks at, and the scope in which a key must be unique.
SELECT 'raw_' || entity AS table_name,
       unnest(['record_id', 'data', 'loaded_at', 'batch_id']) AS column_name,
       unnest([record_id, data, loaded_at::VARCHAR, batch_id]) AS value,
       0 AS scope
FROM raw_snapshots
UNION ALL
SELECT 'dim_contributors',
       unnest(['author_id', 'author_login', 'first_contribution_at', 'last_contribution_at']),
       unnest([
           author_id, author_login, first_contribution_at::VARCHAR, last_contribution_at::VARCHAR
       ]),
       0
FROM dim_contributors
UNION ALL SELECT 'stg_commits', 'commit_sha', commit_sha, 0 FROM stg_commits
UNION ALL SELECT 'stg_pull_requests', 'pr_number', pr_number, repo_id FROM stg_pull_requests
UNION ALL SELECT 'stg_issues', 'issue_number', issue_number, repo_id FROM stg_issues
UNION ALL SELECT 'fact_pull_requests', 'pr_number', pr_number, repo_id FROM fact_pull_requests
UNION ALL SELECT 'fact_issues', 'issue_number', issue_number, repo_id FROM fact_issues
UNION ALL SELECT 'fact_issues_monthly', 'month', month, 0 FROM fact_issues_monthly
UNION ALL SELECT 'fact_pull_requests_monthly', 'month', month, 0 FROM fact_pull_requests_monthly
UNION ALL
SELECT 'mart_contributor_concentration', 'quarter', quarter, 0 FROM mart_contributor_concentration
UNION ALL
SELECT 'mart_contributor_activity', 'author_id', author_id, 0 FROM mart_contributor_activity
