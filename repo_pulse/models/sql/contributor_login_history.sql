WITH logins AS (
    SELECT author_id, author_login, min(loaded_at) AS first_seen_at, max(loaded_at) AS last_seen_at,
           count(DISTINCT (entity, record_id)) AS record_count
    FROM typed_snapshots
    WHERE entity != 'pull_request_details' AND author_id IS NOT NULL AND author_login IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_number() OVER (
           PARTITION BY author_id ORDER BY last_seen_at DESC, first_seen_at DESC, author_login DESC
       ) = 1 AS is_latest
FROM logins
QUALIFY count(*) OVER (PARTITION BY author_id) > 1
