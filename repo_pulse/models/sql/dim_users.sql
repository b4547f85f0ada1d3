SELECT author_id,
       last(author_login ORDER BY active_at NULLS FIRST, author_login NULLS FIRST) AS author_login,
       bool_or(is_bot) AS is_bot,
       min(active_at) AS first_activity_at,
       max(active_at) AS last_activity_at,
       count(*) FILTER (entity = 'commits') AS commit_count,
       count(*) FILTER (entity = 'pull_requests') AS pr_count,
       count(*) FILTER (entity = 'issues') AS issue_count,
       bool_or(entity != 'issues') AS is_code_contributor
FROM current_records
WHERE author_id IS NOT NULL AND entity != 'pull_request_details'
GROUP BY author_id
