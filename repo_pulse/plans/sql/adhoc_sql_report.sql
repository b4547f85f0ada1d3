-- The statement that the ad-hoc report runs by default.
SELECT is_active, dim_contributors.is_bot, count(DISTINCT author_id) AS contributors,
       count(*) AS pull_requests, count(merged_at) AS merged_prs,
       avg(cycle_time_hours) AS avg_cycle_time_hours
FROM fact_pull_requests JOIN dim_contributors USING (author_id)
GROUP BY ALL
