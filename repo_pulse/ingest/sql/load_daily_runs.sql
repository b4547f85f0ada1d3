-- The mark of a day is the greatest date listed on any day before it.
WITH items AS (
    SELECT *, fetched_at::DATE AS day,
           max(item_date) OVER (
               PARTITION BY entity, repo_id ORDER BY fetched_at::DATE
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
           ) AS mark
    FROM listed_items
    WHERE NOT is_stray
),
stored AS (
    SELECT * FROM items
    WHERE item_date > greatest(mark, '2023-01-01')
        OR (item_date IS NULL AND entity != 'pull_requests')
),
runs AS (
    SELECT run_date, unnest(['commits', 'pull_requests', 'issues']) AS entity
    FROM (SELECT DISTINCT fetched_at::DATE AS run_date FROM known_pages)
)
SELECT run_date, entity,
       count(*) FILTER (day = run_date) AS rows_appended,
       count(*) FILTER (day <= run_date) AS total_rows,
       count(DISTINCT record_id) FILTER (day <= run_date) AS distinct_records,
       max(item_date) FILTER (day <= run_date) AS newest_date
FROM runs LEFT JOIN stored USING (entity)
GROUP BY ALL
