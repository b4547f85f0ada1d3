SELECT month, count(number) AS total_merged_prs, avg(cycle_time_hours) AS avg_cycle_time_hours,
       avg(cycle_time_hours) - lag(avg(cycle_time_hours)) OVER series AS cycle_time_mom_change
FROM reviewed_merges
WHERE month BETWEEN '2023-01-01' AND '2026-02-01'
GROUP BY month
WINDOW series AS (ORDER BY month)
