WITH wanted AS (
    SELECT unnest(['commits', 'pull_requests', 'issues']) AS entity, repo_id
    FROM (SELECT repo_id FROM repositories UNION SELECT repo_id FROM stored_marks)
)
SELECT entity, repo_id, coalesce(newest_date, '2023-01-01') AS mark,
       newest_date IS NULL AS is_default, mark > '2026-03-15T12:00:00Z' AS is_ahead
FROM wanted LEFT JOIN stored_marks USING (entity, repo_id)
