SELECT repo_id, record_id, item_date, author_id, loaded_at
FROM appended_items
WHERE entity = 'commits'
