-- The pages of the three entities, with the elements of those that are usable.
SELECT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at),
       CASE WHEN status = 200 AND try(json_type(body)) = 'ARRAY'
            THEN json_extract(body, '$[*]') END AS elements
FROM api_pages
WHERE entity IN ('commits', 'pull_requests', 'issues')
