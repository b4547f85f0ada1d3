SELECT record_id, repo_id, number AS issue_number, author_id, is_bot, state, created_at, closed_at,
       closed_at IS NOT NULL AS is_closed, resolution_time_hours, comments AS comment_count, labels
FROM current_records
WHERE entity = 'issues'
