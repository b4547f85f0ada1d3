WITH wanted AS (
    SELECT repo_id, unnest(['commits', 'pull_requests', 'issues']) AS entity
    FROM (SELECT repo_id FROM repositories WHERE NOT is_archived UNION ALL SELECT NULL)
),
latest AS (
    SELECT entity, repo_id, max(loaded_at) AS last_loaded_at
    FROM snapshot_texts GROUP BY entity, ROLLUP (repo_id)
)
SELECT wanted.*, last_loaded_at,
       date_sub('hour', last_loaded_at, TIMESTAMP '2026-03-15 12:00') AS age_hours,
       CASE WHEN age_hours IS NULL THEN 'empty' WHEN age_hours > 720 THEN 'error'
            WHEN age_hours > 192 THEN 'warn' ELSE 'pass' END AS status
FROM wanted LEFT JOIN latest
    ON latest.entity = wanted.entity AND latest.repo_id IS NOT DISTINCT FROM wanted.repo_id
