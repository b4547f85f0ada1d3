WITH statuses AS (
    SELECT record_id, updated_at AS changed_at, repo_id,
           CASE WHEN merged_at IS NOT NULL THEN 'merged' WHEN state = 'closed' THEN 'closed'
                WHEN is_draft THEN 'draft' ELSE 'open' END AS to_status
    FROM typed_snapshots
    WHERE entity = 'pull_requests' AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY record_id, updated_at ORDER BY loaded_at DESC, data DESC, repo_id DESC
    ) = 1
)
SELECT record_id, changed_at, repo_id,
       lag(to_status) OVER (PARTITION BY record_id ORDER BY changed_at) AS from_status, to_status
FROM statuses
QUALIFY from_status IS DISTINCT FROM to_status
