SELECT repo_id, record_id, item_date, title, loaded_at
FROM appended_items
WHERE entity = 'issues'
