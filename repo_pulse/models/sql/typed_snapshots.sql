-- Every raw row with its times, counts and flags.
SELECT *,
       CASE WHEN regexp_full_match(
                COLUMNS('(.*)_time$'),
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)'
            ) AND COLUMNS('(.*)_time$') >= '0001'
            THEN make_timestamp(epoch_us(try_cast(COLUMNS('(.*)_time$') AS TIMESTAMPTZ)))
       END AS "\1_at",
       CASE WHEN regexp_full_match(COLUMNS('(.*)_digits$'), '\d{1,18}')
            THEN try_cast(COLUMNS('(.*)_digits$') AS BIGINT)
       END AS "\1",
       if(entity = 'commits', committed_time, updated_time) AS item_date,
       author_type = 'Bot' OR contains(lower(author_login), 'bot') AS is_bot,
       draft = 'true' AS is_draft,
       CASE WHEN json_type(payload, '$.parents') = 'ARRAY'
            THEN json_array_length(payload, '$.parents') > 1
       END AS is_merge_commit,
       nullif((payload -> '$.labels')::VARCHAR, 'null') AS labels
FROM snapshot_texts
