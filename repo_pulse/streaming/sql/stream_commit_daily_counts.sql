SELECT repo_id, committed_at::DATE AS commit_date, count(DISTINCT record_id) AS commit_count,
       min(committed_at) AS first_commit_at, max(committed_at) AS last_commit_at
FROM typed_snapshots
WHERE entity = 'commits' AND committed_at IS NOT NULL
GROUP BY ALL
