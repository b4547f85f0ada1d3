WITH levels AS (
    SELECT *, unnest(['owner_quarter', 'owner_year', 'quarter', 'year', 'total']) AS rollup_level
    FROM reviewed_merges LEFT JOIN repositories USING (repo_id)
    WHERE year(merged_at) BETWEEN 2023 AND 2025
)
SELECT rollup_level, if(rollup_level LIKE 'owner%', owner_login, NULL) AS owner_login,
       CASE WHEN rollup_level LIKE '%quarter' THEN quarter
            WHEN rollup_level LIKE '%year' THEN date_trunc('year', merged_at) END AS period,
       count(*) AS merged_prs, count(DISTINCT author_id) AS contributor_count,
       count(DISTINCT repo_id) AS repo_count, avg(cycle_time_hours) AS avg_cycle_time_hours
FROM levels
GROUP BY 1, 2, 3
