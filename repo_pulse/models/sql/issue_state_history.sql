WITH loads AS (
    SELECT * FROM typed_snapshots
    WHERE entity = 'issues' AND payload IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY record_id, loaded_at
        ORDER BY updated_at DESC NULLS LAST, data DESC, repo_id DESC
    ) = 1
),
starts AS (
    SELECT * FROM loads
    WINDOW issue AS (PARTITION BY record_id ORDER BY loaded_at)
    QUALIFY row_number() OVER issue = 1
        OR state IS DISTINCT FROM lag(state) OVER issue
        OR closed_at IS DISTINCT FROM lag(closed_at) OVER issue
        OR labels IS DISTINCT FROM lag(labels) OVER issue
)
SELECT record_id, row_number() OVER issue AS version_no, repo_id, state, closed_at, labels,
       loaded_at AS valid_from, lead(loaded_at) OVER issue AS valid_to
FROM starts
WINDOW issue AS (PARTITION BY record_id ORDER BY loaded_at)
