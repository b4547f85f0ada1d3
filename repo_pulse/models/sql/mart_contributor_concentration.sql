-- Tries every number of leading authors, and takes the first that suffices.
WITH authors AS (
    SELECT quarter, author_id, count(number) AS prs
    FROM reviewed_merges WHERE year(merged_at) BETWEEN 2023 AND 2025 GROUP BY ALL
),
quarters AS (
    SELECT quarter, list(prs ORDER BY prs DESC) AS counts, sum(prs)::BIGINT AS total
    FROM authors GROUP BY quarter
)
SELECT quarter, total AS total_quarter_prs, len(counts) AS total_contributors,
       [n FOR n IN generate_series(1, len(counts)) IF 5 * list_sum(counts[:n]) >= 4 * total][1]
           AS contributors_for_80pct
FROM quarters
WHERE total > 0
