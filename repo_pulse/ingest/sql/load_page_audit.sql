WITH items AS (
    SELECT repo_id, entity, listing_id, count(*) AS listed, count(DISTINCT record_id) AS different
    FROM listed_items GROUP BY ALL
),
listings AS (
    SELECT repo_id, entity, listing_id, count(*) AS responses, count(elements) AS usable_pages,
           count(*) FILTER (status = 200 AND elements IS NULL) AS broken_pages,
           count(*) FILTER (status = 403 AND body ILIKE '%rate limit%') AS rate_limited,
           max(page_no) AS last_page,
           coalesce(list(page_no) FILTER (elements IS NOT NULL), []) AS usable_numbers,
           coalesce(sum(len(elements)), 0)::BIGINT AS element_count
    FROM known_pages GROUP BY ALL
)
SELECT repo_id, entity, listing_id, responses, usable_pages, broken_pages, rate_limited,
       responses - usable_pages - broken_pages - rate_limited AS failed_pages,
       len([n FOR n IN generate_series(1, last_page) IF NOT list_contains(usable_numbers, n)])
           AS missing_pages,
       coalesce(listed, 0) AS item_count,
       element_count - item_count AS bad_elements,
       coalesce(different, 0) AS distinct_items
FROM listings LEFT JOIN items USING (repo_id, entity, listing_id)
