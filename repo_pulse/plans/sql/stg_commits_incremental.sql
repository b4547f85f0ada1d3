WITH loads AS (
    SELECT record_id, bool_or(loaded_at < '2026-01-01') AS was_stored,
           bool_or(loaded_at >= '2026-01-01') AS came_again
    FROM snapshot_texts WHERE entity = 'commits' GROUP BY record_id
)
SELECT stg_commits.*,
       CASE WHEN NOT came_again THEN 'kept' WHEN was_stored THEN 'replaced' ELSE 'inserted' END
           AS merge_action
FROM stg_commits JOIN loads USING (record_id)
