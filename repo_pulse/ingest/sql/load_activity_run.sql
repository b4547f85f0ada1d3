WITH known AS (
    SELECT entity, repo_id FROM stored_marks UNION SELECT entity, repo_id FROM known_pages
),
fetched AS (SELECT entity, repo_id, count(*) AS items FROM listed_items GROUP BY ALL),
added AS (
    SELECT entity, repo_id, count(*) AS items, max(item_date) AS added_date
    FROM appended_items GROUP BY ALL
)
SELECT entity, repo_id,
       coalesce(newest_date, '2023-01-01') AS mark_before,
       coalesce(stored_rows, 0) AS rows_before,
       coalesce(fetched.items, 0) AS items_fetched,
       coalesce(added.items, 0) AS rows_appended,
       rows_before + rows_appended AS rows_after,
       coalesce(added_date, mark_before) AS mark_after
FROM known
LEFT JOIN stored_marks USING (entity, repo_id)
LEFT JOIN fetched USING (entity, repo_id)
LEFT JOIN added USING (entity, repo_id)
