SELECT repo_id, record_id, item_date, state, loaded_at
FROM appended_items
WHERE entity = 'pull_requests'
