WITH fetched AS (
    SELECT entity, repo_id, record_id, max(item_date) AS item_date
    FROM listed_items WHERE NOT is_stray GROUP BY ALL
)
SELECT entity, repo_id, record_id, fetched.item_date, newest_date AS mark,
       if(count(stored.data) = 0, 'absent', 'outdated') AS reason
FROM fetched
JOIN stored_marks USING (entity, repo_id)
LEFT JOIN typed_snapshots AS stored USING (entity, repo_id, record_id)
WHERE fetched.item_date > '2023-01-01' AND fetched.item_date <= newest_date
GROUP BY ALL
HAVING count(*) FILTER (stored.item_date >= fetched.item_date) = 0
