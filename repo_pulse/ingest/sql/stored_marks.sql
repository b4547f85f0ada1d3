-- The rows and the newest date that each raw table holds for each repository.
SELECT entity, repo_id, count(*) AS stored_rows, max(nullif(item_date, '')) AS newest_date
FROM typed_snapshots
WHERE entity != 'pull_request_details'
GROUP BY ALL
