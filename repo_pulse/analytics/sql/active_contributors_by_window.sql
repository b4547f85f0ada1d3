WITH windows AS (
    SELECT as_of, unnest([1, 3, 6, 12]) AS window_months
    FROM generate_series(TIMESTAMP '2023-02-01', TIMESTAMP '2026-03-01', INTERVAL 1 MONTH) t(as_of)
),
work AS (
    SELECT author_id, active_at,
           active_at = min(active_at) OVER (PARTITION BY author_id) AS is_first
    FROM code_contributions WHERE by_human
)
SELECT as_of::DATE AS as_of_date, window_months, count(DISTINCT author_id) AS active_contributors,
       count(DISTINCT author_id) FILTER (is_first) AS new_contributors
FROM windows LEFT JOIN work ON active_at >= as_of - to_months(window_months) AND active_at < as_of
GROUP BY ALL
