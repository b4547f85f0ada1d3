WITH authors AS (
    SELECT repo_id, quarter, author_id, count(*) AS prs
    FROM reviewed_merges
    WHERE year(merged_at) BETWEEN 2023 AND 2025 AND number IS NOT NULL
    GROUP BY ALL
),
quarters AS (
    SELECT repo_id, quarter, list(prs ORDER BY prs DESC) AS counts, sum(prs)::BIGINT AS total,
           unnest([50, 80, 90]) AS pct
    FROM authors GROUP BY repo_id, quarter
)
SELECT repo_id, quarter, pct AS threshold_pct, total AS total_quarter_prs,
       len(counts) AS total_contributors,
       [n FOR n IN generate_series(1, len(counts)) IF 100 * list_sum(counts[:n]) >= pct * total][1]
           AS contributors_needed
FROM quarters
