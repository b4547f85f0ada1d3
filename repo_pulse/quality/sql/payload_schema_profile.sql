WITH stored AS (SELECT *, count(*) OVER (PARTITION BY entity) AS table_rows FROM snapshot_texts),
members AS (
    SELECT entity, table_rows, loaded_at, unnest(json_keys(payload)) AS json_key,
           unnest(json_type(payload, '$.*')) AS kind
    FROM stored
    UNION ALL
    SELECT entity, table_rows, loaded_at, NULL, 'DAMAGED' FROM stored WHERE payload IS NULL
)
SELECT 'raw_' || entity AS table_name, json_key,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
       count(*) AS row_count, count(*) / max(table_rows) AS row_share,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM members
GROUP BY ALL
