WITH spans AS (
    SELECT repo_id, created_at::DATE AS opens,
           CASE WHEN closed_at < created_at THEN opens
                WHEN closed_at <= '2026-03-15 12:00' THEN closed_at::DATE END AS closes
    FROM fact_issues
    WHERE created_at <= '2026-03-15 12:00'
),
days AS (SELECT DISTINCT repo_id, unnest([opens, closes]) AS activity_date FROM spans)
SELECT repo_id, activity_date, count(*) FILTER (opens = activity_date) AS opened_count,
       count(*) FILTER (closes = activity_date) AS closed_count,
       count(*) FILTER (closes IS NULL OR closes > activity_date) AS backlog
FROM days JOIN spans USING (repo_id)
WHERE opens <= activity_date
GROUP BY ALL
