WITH authors AS (
    SELECT repo_id, quarter, author_id, count(*) AS merged_prs
    FROM reviewed_merges
    WHERE year(merged_at) BETWEEN 2023 AND 2025 AND author_id IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, rank() OVER ranking AS contributor_rank, sum(merged_prs) OVER ranking AS so_far,
           sum(merged_prs) OVER (PARTITION BY repo_id, quarter) AS total
    FROM authors
    WINDOW ranking AS (PARTITION BY repo_id, quarter ORDER BY merged_prs DESC, author_id)
),
core AS (SELECT * FROM ranked WHERE 5 * (so_far - merged_prs) < 4 * total)
SELECT repo_id, quarter, author_id, contributor_rank, merged_prs, so_far / total AS running_share,
       EXISTS (
           SELECT * FROM core AS earlier
           WHERE earlier.repo_id = core.repo_id AND earlier.author_id = core.author_id
               AND earlier.quarter + INTERVAL 3 MONTH = core.quarter
       ) AS was_core_before
FROM core
