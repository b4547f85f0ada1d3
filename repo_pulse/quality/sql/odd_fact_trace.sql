WITH judged AS (
    SELECT entity, record_id, if(entity = 'issues', closed_at, merged_at) AS ended_at,
           CASE WHEN created_at IS NULL THEN 'no_start'
                WHEN ended_at < created_at THEN 'ends_before_start'
                WHEN created_at > '2026-03-15 12:00:00' OR ended_at > '2026-03-15 12:00:00'
                    THEN 'future'
                WHEN ended_at IS NOT NULL AND state IS DISTINCT FROM 'closed'
                    OR entity = 'issues' AND state = 'closed' AND ended_at IS NULL
                    THEN 'state_mismatch'
           END AS problem
    FROM current_records
    WHERE entity IN ('pull_requests', 'issues')
)
SELECT entity, record_id, row_number() OVER history AS snapshot_no, problem,
       lead(false, 1, true) OVER history AS is_current, repo_id, loaded_at, batch_id, data
FROM typed_snapshots JOIN judged USING (entity, record_id)
WHERE problem IS NOT NULL
WINDOW history AS (
    PARTITION BY entity, record_id
    ORDER BY loaded_at, updated_at NULLS FIRST, data, repo_id, batch_id
)
