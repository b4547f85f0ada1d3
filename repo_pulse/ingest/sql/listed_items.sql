-- One row for each time that an item is listed on a usable page.
WITH listed AS (SELECT * EXCLUDE (body, elements), unnest(elements) AS item FROM known_pages),
picked AS (
    SELECT *,
           item -> if(entity = 'commits', '$.sha', '$.id') AS json_record_id,
           item -> if(entity = 'commits', '$.commit.committer.date', '$.updated_at')
               AS json_item_date,
           item -> '$.author.id' AS json_author_id,
           item -> '$.state' AS json_state,
           item -> '$.title' AS json_title
    FROM listed
    WHERE json_type(item) = 'OBJECT'
),
items AS (
    SELECT entity, repo_id, listing_id, page_id, fetched_at, item::VARCHAR AS data,
           entity = 'issues' AND list_contains(json_keys(item), 'pull_request') AS is_stray,
           CASE WHEN json_type(COLUMNS('^json_(.*)')) NOT IN ('OBJECT', 'ARRAY')
                THEN COLUMNS('^json_(.*)') ->> '$' END AS "\1"
    FROM picked
)
SELECT * FROM items WHERE record_id IS NOT NULL
