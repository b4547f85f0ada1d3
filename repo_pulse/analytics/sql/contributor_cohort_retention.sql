WITH people AS (
    SELECT date_trunc('quarter', min(active_at)) AS cohort_quarter,
           list(date_trunc('quarter', active_at)) AS active_quarters
    FROM code_contributions
    WHERE by_human AND active_at IS NOT NULL
    GROUP BY author_id
),
followed AS (
    SELECT *, unnest(generate_series(cohort_quarter, TIMESTAMP '2025-10-01', INTERVAL 3 MONTH))
                  AS later
    FROM people
    WHERE year(cohort_quarter) BETWEEN 2023 AND 2025
)
SELECT cohort_quarter, date_diff('quarter', cohort_quarter, later)::INT AS quarters_later,
       count(*) AS cohort_size,
       count(*) FILTER (list_contains(active_quarters, later)) AS active_count,
       active_count / cohort_size AS retention
FROM followed
GROUP BY 1, 2
