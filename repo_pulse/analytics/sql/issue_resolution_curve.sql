WITH observed AS (
    SELECT year(created_at)::INT AS opened_year, closed_at <= '2026-03-15 12:00' AS has_closed,
           date_sub('day', created_at, least(closed_at, TIMESTAMP '2026-03-15 12:00')) AS days
    FROM fact_issues
    WHERE created_at BETWEEN '2023-01-01' AND '2026-03-15 12:00'
        AND (closed_at < created_at) IS NOT TRUE
),
steps AS (
    SELECT opened_year, duration_days, closed_count, count(*) AS at_risk
    FROM (
        SELECT opened_year, days AS duration_days, count(*) AS closed_count
        FROM observed WHERE has_closed GROUP BY ALL
    )
    JOIN observed USING (opened_year)
    WHERE days >= duration_days
    GROUP BY ALL
)
SELECT *, product(1 - closed_count / at_risk) OVER so_far AS share_open
FROM steps
WINDOW so_far AS (PARTITION BY opened_year ORDER BY duration_days)
