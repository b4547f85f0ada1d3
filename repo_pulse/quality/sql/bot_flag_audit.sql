SELECT author_id,
       CASE WHEN bool_or(author_type = 'Bot') THEN 'type'
            WHEN bool_or(is_bot) THEN 'login_only' ELSE 'undecided' END AS reason,
       min(author_login) FILTER (is_bot IS NOT FALSE) AS example_login,
       count(*) FILTER (is_bot AND entity = 'commits') AS flagged_commits,
       count(*) FILTER (is_bot AND entity = 'pull_requests') AS flagged_prs,
       count(*) FILTER (is_bot AND entity = 'issues') AS flagged_issues,
       count(*) - count(is_bot) AS undecided_records,
       count(*) FILTER (NOT is_bot) AS human_records
FROM current_records
WHERE author_id IS NOT NULL AND entity != 'pull_request_details'
GROUP BY author_id
HAVING human_records < count(*)
