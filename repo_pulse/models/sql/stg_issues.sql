SELECT record_id, repo_id, number AS issue_number, title, state, created_at, closed_at, updated_at,
       author_login, author_id, is_bot, comments AS comment_count, labels
FROM current_records
WHERE entity = 'issues'
