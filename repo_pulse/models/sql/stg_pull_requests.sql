SELECT record_id, repo_id, number AS pr_number, created_at, updated_at, closed_at, merged_at,
       author_login, author_id, is_bot, state, is_draft, merge_commit_sha, commits AS commit_count
FROM current_records
WHERE entity = 'pull_requests'
