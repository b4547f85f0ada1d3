SELECT month,
       CASE WHEN lines_changed IS NULL THEN 'unknown' WHEN lines_changed >= 1000 THEN 'l'
            WHEN lines_changed >= 100 THEN 'm' WHEN lines_changed >= 10 THEN 's' ELSE 'xs'
       END AS size_band,
       count(*) AS merged_prs, count(*) / sum(count(*)) OVER (PARTITION BY month) AS month_share,
       avg(reviewed_merges.cycle_time_hours) AS avg_cycle_time_hours
FROM reviewed_merges JOIN fact_pull_request_sizes USING (record_id)
WHERE month BETWEEN '2023-01-01' AND '2026-02-01'
GROUP BY 1, 2
