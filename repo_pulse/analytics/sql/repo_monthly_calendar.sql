WITH calendar AS (
    SELECT repo_id,
           unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2026-02-01', INTERVAL 1 MONTH))
               AS month
    FROM repositories
),
merges AS (SELECT repo_id, month, count(*) AS prs FROM reviewed_merges GROUP BY ALL)
SELECT repo_id, month, coalesce(opened_count, 0) AS opened_count,
       coalesce(closed_count, 0) AS closed_count, coalesce(prs, 0) AS merged_prs,
       closed_to_opened_ratio,
       closed_to_opened_ratio - lag(closed_to_opened_ratio) OVER series AS ratio_mom_change
FROM calendar
LEFT JOIN issue_counts_by_month USING (repo_id, month)
LEFT JOIN merges USING (repo_id, month)
WINDOW series AS (PARTITION BY repo_id ORDER BY month)
