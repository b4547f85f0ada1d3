-- Every raw row with the fields of its payload as text. Times are in UTC, without a zone.
WITH parsed AS (
    SELECT * REPLACE (make_timestamp(epoch_us(loaded_at)) AS loaded_at),
           CASE WHEN try(json_type(data)) = 'OBJECT' THEN data::JSON END AS payload
    FROM raw_snapshots
),
located AS (
    SELECT *, payload -> if(entity = 'commits', '$.author', '$.user') AS account FROM parsed
),
picked AS (
    SELECT *,
           payload -> '$.sha' AS json_sha,
           payload -> '$.number' AS json_number,
           payload -> '$.title' AS json_title,
           payload -> '$.state' AS json_state,
           payload -> '$.draft' AS json_draft,
           payload -> '$.merge_commit_sha' AS json_merge_commit_sha,
           payload -> '$.parents[0].sha' AS json_first_parent,
           payload -> '$.parents[1].sha' AS json_second_parent,
           payload -> '$.commit.author.email' AS json_email,
           payload -> '$.commit.author.date' AS json_authored_time,
           payload -> '$.commit.committer.date' AS json_committed_time,
           payload -> '$.created_at' AS json_created_time,
           payload -> '$.updated_at' AS json_updated_time,
           payload -> '$.closed_at' AS json_closed_time,
           payload -> '$.merged_at' AS json_merged_time,
           payload -> '$.commits' AS json_commits_digits,
           payload -> '$.comments' AS json_comments_digits,
           payload -> '$.additions' AS json_additions_digits,
           payload -> '$.deletions' AS json_deletions_digits,
           payload -> '$.changed_files' AS json_changed_files_digits,
           account -> '$.id' AS json_author_id,
           account -> '$.login' AS json_author_login,
           account -> '$.type' AS json_author_type
    FROM located
)
SELECT entity, record_id, data, loaded_at, batch_id, repo_id, payload,
       CASE WHEN json_type(COLUMNS('^json_(.*)')) NOT IN ('OBJECT', 'ARRAY')
            THEN COLUMNS('^json_(.*)') ->> '$' END AS "\1"
FROM picked
