WITH earlier AS (
    SELECT DISTINCT author_id, repo_id FROM code_contributions
    WHERE by_human AND year(active_at) = 2024
),
later AS (
    SELECT DISTINCT author_id, repo_id FROM code_contributions
    WHERE by_human AND year(active_at) = 2025
),
arrivals AS (SELECT * FROM later EXCEPT SELECT * FROM earlier),
fates AS (
    SELECT *,
           CASE WHEN (author_id, repo_id) IN (SELECT (author_id, repo_id) FROM later) THEN 'stayed'
                WHEN author_id IN (SELECT author_id FROM arrivals) THEN 'moved'
                WHEN author_id IN (SELECT author_id FROM later) THEN 'narrowed'
                ELSE 'stopped' END AS fate
    FROM earlier
),
tops AS (
    SELECT fates.repo_id, arrivals.repo_id AS destination, count(*) AS people
    FROM fates JOIN arrivals USING (author_id)
    WHERE fate = 'moved'
    GROUP BY fates.repo_id, arrivals.repo_id
    QUALIFY row_number() OVER (PARTITION BY fates.repo_id ORDER BY people DESC, destination) = 1
)
SELECT repo_id, count(*) AS prior_people,
       count(*) FILTER (fate = 'stayed') AS stayed,
       count(*) FILTER (fate = 'moved') AS moved,
       count(*) FILTER (fate = 'narrowed') AS narrowed,
       count(*) FILTER (fate = 'stopped') AS stopped,
       min(destination) AS top_destination_id,
       coalesce(min(people), 0) AS top_destination_people
FROM fates LEFT JOIN tops USING (repo_id)
GROUP BY repo_id
