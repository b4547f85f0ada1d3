-- Dated items come with their entity's first load, undated ones again with every later load.
WITH stored AS (
    SELECT entity, record_id, 0 AS came_with FROM raw_snapshots
    UNION ALL
    SELECT entity, record_id,
           unnest(generate_series(first_load, if(item_date IS NULL, 3, first_load)))
    FROM (SELECT *, if(entity = 'commits', 1, 2) AS first_load FROM appended_items)
),
attempts AS (
    SELECT attempt, unnest(['commits', 'pull_requests', 'issues']) AS entity
    FROM (SELECT unnest([1, 2, 3]) AS attempt)
)
SELECT attempt, entity,
       count(*) FILTER (came_with = attempt) AS rows_appended,
       count(*) FILTER (came_with <= attempt) AS total_rows,
       count(DISTINCT record_id) FILTER (came_with <= attempt) AS distinct_records
FROM attempts LEFT JOIN stored USING (entity)
GROUP BY ALL
