-- Issues opened and closed in each repository and month, at any date.
WITH opened AS (
    SELECT repo_id, date_trunc('month', created_at) AS month, count(*) AS issues
    FROM fact_issues WHERE created_at IS NOT NULL GROUP BY ALL
),
closed AS (
    SELECT repo_id, date_trunc('month', closed_at) AS month, count(*) AS issues
    FROM fact_issues WHERE closed_at IS NOT NULL GROUP BY ALL
)
SELECT repo_id, month,
       coalesce(opened.issues, 0) AS opened_count,
       coalesce(closed.issues, 0) AS closed_count,
       closed_count / opened.issues AS closed_to_opened_ratio
FROM opened FULL JOIN closed USING (repo_id, month)
