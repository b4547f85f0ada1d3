SELECT date_trunc('quarter', created_at) AS quarter,
       CASE WHEN author_id IS NULL THEN 'unknown' WHEN fact_issues.is_bot THEN 'bot'
            WHEN first_contribution_at IS NULL THEN 'reporter_only'
            WHEN first_contribution_at <= created_at THEN 'contributor'
            ELSE 'later_contributor' END AS author_kind,
       count(*) AS issue_count, count(DISTINCT author_id) AS author_count,
       count(closed_at) AS closed_count, avg(resolution_time_hours) AS avg_resolution_hours
FROM fact_issues LEFT JOIN dim_contributors USING (author_id)
WHERE year(created_at) BETWEEN 2023 AND 2025
GROUP BY ALL
