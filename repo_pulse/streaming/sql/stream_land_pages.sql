SELECT entity, repo_id, record_id, count(*) AS copies, max(item_date) AS newest_date
FROM listed_items
WHERE NOT is_stray
GROUP BY ALL
