WITH judged AS (
    SELECT entity, loaded_at::DATE AS load_date, strlen(data) AS bytes,
           coalesce(data = lag(data) OVER record AND repo_id = lag(repo_id) OVER record, false)
               AS is_repeat
    FROM typed_snapshots
    WHERE entity != 'pull_request_details'
    WINDOW record AS (
        PARTITION BY entity, record_id
        ORDER BY loaded_at, updated_at NULLS FIRST, data, repo_id, batch_id
    )
)
SELECT entity, load_date, count(*) AS rows_before, count(*) FILTER (NOT is_repeat) AS rows_after,
       sum(if(is_repeat, bytes, 0))::BIGINT AS bytes_dropped
FROM judged
GROUP BY ALL
