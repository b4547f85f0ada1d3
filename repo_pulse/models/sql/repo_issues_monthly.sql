SELECT *, closed_to_opened_ratio - lag(closed_to_opened_ratio) OVER series AS ratio_mom_change
FROM issue_counts_by_month
WHERE month BETWEEN '2023-01-01' AND '2026-02-01'
WINDOW series AS (PARTITION BY repo_id ORDER BY month)
