SELECT record_id, repo_id, number AS pr_number, author_id, is_bot, is_draft, state, created_at,
       merged_at, merged_at IS NOT NULL AS is_merged, cycle_time_hours, commits AS commit_count
FROM current_records
WHERE entity = 'pull_requests'
