-- The last snapshot of each record.
SELECT *,
       (epoch_us(merged_at) - epoch_us(created_at)) // 3600000000 AS cycle_time_hours,
       (epoch_us(closed_at) - epoch_us(created_at)) // 3600000000 AS resolution_time_hours,
       if(entity = 'commits', authored_at, created_at) AS active_at,
       min(loaded_at) OVER (PARTITION BY entity, record_id) AS first_loaded_at
FROM typed_snapshots
QUALIFY row_number() OVER (
    PARTITION BY entity, record_id
    ORDER BY loaded_at DESC, updated_at DESC NULLS LAST, data DESC, repo_id DESC, batch_id DESC
) = 1
