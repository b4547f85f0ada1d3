WITH months AS (
    SELECT month, count(*) AS n, list(cycle_time_hours ORDER BY cycle_time_hours) AS hours,
           first(record_id ORDER BY cycle_time_hours DESC, record_id) AS slowest_record_id
    FROM reviewed_merges
    WHERE month BETWEEN '2023-01-01' AND '2026-02-01' AND created_at IS NOT NULL
    GROUP BY month
)
SELECT month, n AS merged_prs, list_avg(hours) AS avg_hours, hours[(n + 1) // 2] AS median_hours,
       hours[(9 * n + 9) // 10] AS p90_hours, hours[n] AS max_hours, slowest_record_id,
       list_avg(hours[:n - 1]) AS avg_without_slowest
FROM months
