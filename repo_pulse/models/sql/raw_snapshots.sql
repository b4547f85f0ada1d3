-- Every raw row, with the entity of its table.
SELECT 'commits' AS entity, record_id, data, loaded_at, batch_id, repo_id FROM raw_commits
UNION ALL
SELECT 'pull_requests', record_id, data, loaded_at, batch_id, repo_id FROM raw_pull_requests
UNION ALL
SELECT 'issues', record_id, data, loaded_at, batch_id, repo_id FROM raw_issues
UNION ALL
SELECT 'pull_request_details', record_id, data, loaded_at, batch_id, repo_id
FROM raw_pull_request_details
