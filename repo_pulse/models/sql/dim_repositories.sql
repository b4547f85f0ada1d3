WITH records AS (SELECT * FROM current_records WHERE entity != 'pull_request_details')
SELECT repo_id, owner_login || '/' || repo_name AS full_name, main_language, is_archived,
       count(*) FILTER (entity = 'commits') AS commit_count,
       count(*) FILTER (entity = 'pull_requests') AS pr_count,
       count(*) FILTER (entity = 'issues') AS issue_count,
       count(*) FILTER (entity = 'pull_requests' AND state = 'open') AS open_prs,
       count(*) FILTER (entity = 'issues' AND state = 'open') AS open_issues,
       count(DISTINCT author_id) FILTER (entity != 'issues') AS contributor_count,
       max(active_at) FILTER (entity != 'issues' AND active_at <= '2026-03-15 12:00')
           AS last_contribution_at
FROM repositories FULL JOIN records USING (repo_id)
GROUP BY ALL
