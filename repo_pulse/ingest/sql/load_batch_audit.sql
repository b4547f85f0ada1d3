WITH stored AS (
    SELECT *, loaded_at = min(loaded_at) OVER (PARTITION BY entity, record_id) AS is_new
    FROM typed_snapshots
    WHERE entity != 'pull_request_details'
),
runs AS (
    SELECT *, unnest(['commits', 'pull_requests', 'issues']) AS entity
    FROM (SELECT DISTINCT batch_id, loaded_at FROM stored)
)
SELECT batch_id, loaded_at, entity, count(record_id) AS row_count,
       count(DISTINCT record_id) AS distinct_records, count(DISTINCT repo_id) AS repo_count,
       count(DISTINCT record_id) FILTER (is_new) AS new_records,
       count(record_id) - count(payload) AS damaged_rows
FROM runs LEFT JOIN stored USING (batch_id, loaded_at, entity)
GROUP BY ALL
