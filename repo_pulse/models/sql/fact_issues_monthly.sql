WITH totals AS (
    SELECT month, sum(opened_count)::BIGINT AS opened, sum(closed_count)::BIGINT AS closed
    FROM repo_issues_monthly GROUP BY month
)
SELECT month, opened AS opened_count, closed AS closed_count,
       closed / nullif(opened, 0) AS closed_to_opened_ratio,
       closed_to_opened_ratio - lag(closed / nullif(opened, 0)) OVER (ORDER BY month)
           AS ratio_mom_change
FROM totals
