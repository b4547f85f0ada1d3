WITH authors AS (
    SELECT repo_id, greatest(year(merged_at), 2023) AS year, author_id, count(*) AS prs
    FROM fact_pull_requests
    WHERE NOT is_draft AND NOT is_bot AND year(merged_at) <= 2025 GROUP BY ALL
),
years AS (
    SELECT repo_id, year, total, len(counts) AS people,
           [n FOR n IN generate_series(1, people) IF 5 * list_sum(counts[:n]) >= 4 * total][1]
               AS few
    FROM (
        SELECT repo_id, year, list(prs ORDER BY prs DESC) AS counts, sum(prs)::BIGINT AS total
        FROM authors GROUP BY ALL
    )
)
SELECT repo_id,
       coalesce(later.total, 0) AS merged_prs, coalesce(earlier.total, 0) AS merged_prs_before,
       coalesce(later.people, 0) AS authors, coalesce(earlier.people, 0) AS authors_before,
       coalesce(later.few, 0) AS core, coalesce(earlier.few, 0) AS core_before,
       coalesce(oldest.total, 0) AS merged_prs_earlier,
       CASE WHEN later.total IS NULL THEN 'dormant'
            WHEN earlier.total IS NULL AND oldest.total IS NULL THEN 'new'
            WHEN earlier.total IS NULL THEN 'revived'
            WHEN later.total < earlier.total AND later.people < earlier.people THEN 'narrowing'
            WHEN later.total <= earlier.total / 2 THEN 'declining'
            WHEN later.total > earlier.total AND later.people > earlier.people THEN 'widening'
            ELSE 'steady' END AS trend
FROM (SELECT * FROM years WHERE year = 2025) AS later
FULL JOIN (SELECT * FROM years WHERE year = 2024) AS earlier USING (repo_id)
FULL JOIN (SELECT * FROM years WHERE year = 2023) AS oldest USING (repo_id)
