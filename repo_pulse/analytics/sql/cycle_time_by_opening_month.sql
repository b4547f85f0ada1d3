WITH merges AS (
    SELECT *, count(*) OVER (PARTITION BY month) AS month_total
    FROM reviewed_merges
    WHERE month BETWEEN '2023-01-01' AND '2026-02-01' AND created_at IS NOT NULL
)
SELECT month, date_trunc('month', created_at) AS opened_month, count(*) AS merged_prs,
       avg(cycle_time_hours) AS avg_cycle_time_hours,
       sum(cycle_time_hours) / max(month_total) AS hours_of_mean
FROM merges
GROUP BY ALL
