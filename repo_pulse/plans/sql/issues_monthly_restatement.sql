WITH known_then AS (
    SELECT * FROM typed_snapshots
    WHERE entity = 'issues' AND loaded_at < '2026-01-01'
    QUALIFY row_number() OVER (
        PARTITION BY record_id ORDER BY loaded_at DESC, updated_at DESC NULLS LAST, data DESC
    ) = 1
),
happenings AS (
    SELECT created_at AS happened_at, 1 AS opened, 0 AS closed FROM known_then
    UNION ALL
    SELECT closed_at, 0, 1 FROM known_then
),
published_then AS (
    SELECT date_trunc('month', happened_at) AS month, sum(opened)::BIGINT AS old_opened,
           sum(closed)::BIGINT AS old_closed
    FROM happenings WHERE year(happened_at) BETWEEN 2023 AND 2025 GROUP BY ALL
)
SELECT month, old_opened, old_closed, opened_count AS new_opened, closed_count AS new_closed,
       CASE WHEN old_opened IS NULL THEN 'added' WHEN new_opened IS NULL THEN 'removed'
            WHEN old_opened != new_opened OR old_closed != new_closed THEN 'restated'
            ELSE 'same' END AS status
FROM published_then FULL JOIN fact_issues_monthly USING (month)
