-- Without batch_id, which is new in every run. Stored details are taken to be loaded before now.
WITH parsed AS (
    SELECT response_id, fetched_at, body,
           CASE WHEN try(json_type(body)) = 'OBJECT' THEN body::JSON END AS payload
    FROM api_detail_responses
    WHERE status = 200
),
picked AS (
    SELECT *, payload ->> '$.id' AS record_id, payload ->> '$.updated_at' AS time,
           payload ->> '$.additions' AS additions, payload ->> '$.deletions' AS deletions
    FROM parsed
    WHERE json_type(payload, '$.id') NOT IN ('NULL', 'OBJECT', 'ARRAY')
),
best AS (
    SELECT record_id, response_id, body,
           CASE WHEN regexp_full_match(
                    time,
                    '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)'
                ) AND time >= '0001'
                THEN make_timestamp(epoch_us(try_cast(time AS TIMESTAMPTZ)))
           END AS updated_at,
           CASE WHEN regexp_full_match(additions || ' ' || deletions, '\d{1,18} \d{1,18}')
                THEN try_cast(additions AS BIGINT) + try_cast(deletions AS BIGINT)
           END AS lines_changed
    FROM picked
    QUALIFY row_number() OVER (
        PARTITION BY record_id
        ORDER BY updated_at DESC NULLS LAST, fetched_at DESC, response_id DESC
    ) = 1
)
SELECT sizes.record_id, sizes.repo_id, details_status AS status_before,
       CASE WHEN response_id IS NULL THEN 'no_response'
            WHEN details_status = 'missing' OR best.updated_at > stored.updated_at THEN 'appended'
            ELSE 'not_newer' END AS outcome,
       response_id,
       if(outcome = 'appended', body, NULL) AS data,
       if(outcome = 'appended', TIMESTAMP '2026-03-15 12:00:00', NULL) AS loaded_at,
       CASE WHEN outcome != 'appended' THEN details_status
            WHEN best.updated_at < pr.updated_at THEN 'stale'
            ELSE 'fresh' END AS status_after,
       if(outcome = 'appended', best.lines_changed, sizes.lines_changed) AS lines_changed
FROM fact_pull_request_sizes AS sizes
JOIN current_records AS pr ON pr.entity = 'pull_requests' AND pr.record_id = sizes.record_id
LEFT JOIN current_records AS stored
    ON stored.entity = 'pull_request_details' AND stored.record_id = sizes.record_id
LEFT JOIN best ON best.record_id = sizes.record_id
WHERE details_status != 'fresh'
