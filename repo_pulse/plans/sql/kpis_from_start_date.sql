-- From 15 February 2024, as seen on 20 November 2025.
WITH monthly AS (
    SELECT 'issue_resolution' AS kpi, month AS period, sum(opened_count)::BIGINT AS volume,
           sum(closed_count) / nullif(volume, 0) AS kpi_value
    FROM issue_counts_by_month GROUP BY month
    UNION ALL
    SELECT 'cycle_time', month, count(number), avg(cycle_time_hours)
    FROM reviewed_merges GROUP BY month
),
authors AS (
    SELECT quarter, author_id, count(number) AS prs
    FROM reviewed_merges WHERE merged_at >= '2024-02-15' AND merged_at < '2025-10-01' GROUP BY ALL
),
quarters AS (
    SELECT quarter, list(prs ORDER BY prs DESC) AS counts, sum(prs)::BIGINT AS total
    FROM authors GROUP BY quarter
)
SELECT *, kpi_value - lag(kpi_value) OVER (PARTITION BY kpi ORDER BY period) AS kpi_change
FROM monthly
WHERE period BETWEEN '2024-03-01' AND '2025-10-01'
UNION ALL
SELECT 'concentration', quarter, total,
       [n FOR n IN generate_series(1, len(counts)) IF 5 * list_sum(counts[:n]) >= 4 * total][1],
       NULL
FROM quarters
WHERE total > 0
