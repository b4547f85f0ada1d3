WITH closures AS (
    SELECT repo_id, author_id, date_trunc('month', closed_at) AS month, closed_at::DATE AS day
    FROM fact_issues
    WHERE closed_at >= '2023-01-01' AND closed_at < '2026-03-01'
),
windows AS (
    SELECT repo_id, month, count(*) AS closed_count, burst_start,
           count(*) FILTER (day - burst_start IN (0, 1)) AS burst_closed,
           count(DISTINCT author_id) FILTER (day - burst_start IN (0, 1)) AS burst_authors
    FROM (SELECT DISTINCT repo_id, month, day AS burst_start FROM closures)
    JOIN closures USING (repo_id, month)
    GROUP BY ALL
)
SELECT *, burst_closed / closed_count AS burst_share
FROM windows
QUALIFY rank() OVER (PARTITION BY repo_id, month ORDER BY burst_closed DESC, burst_start) = 1
