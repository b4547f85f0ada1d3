-- What one loader run appends. The run's batch_id is random, so no statement has it.
SELECT listed_items.*, TIMESTAMP '2026-03-15 12:00' AS loaded_at
FROM listed_items LEFT JOIN stored_marks USING (entity, repo_id)
WHERE NOT is_stray AND (
    item_date > coalesce(newest_date, '2023-01-01')
    OR (item_date IS NULL AND entity != 'pull_requests')
)
