WITH work AS (
    SELECT repo_id, entity, date_sub('day', created_at, TIMESTAMP '2026-03-15 12:00') AS age,
           updated_at + INTERVAL 90 DAY <= '2026-03-15 12:00' AS is_idle
    FROM current_records
    WHERE entity IN ('issues', 'pull_requests') AND state = 'open'
)
SELECT repo_id, entity,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age >= 365 THEN 'older' WHEN age >= 90 THEN 'year'
            WHEN age >= 30 THEN 'quarter' WHEN age >= 7 THEN 'month' ELSE 'week' END AS age_band,
       count(*) AS open_count, count(*) FILTER (is_idle) AS idle_count, max(age) AS max_age_days
FROM work
GROUP BY ALL
