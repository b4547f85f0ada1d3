WITH checks AS (
    SELECT entity, record_id, repo_id, unnest([
        {entities: ['commits'], path: 'commit.author.date', reason: 'bad_time',
         value: authored_time, is_read: authored_at IS NOT NULL},
        (['pull_requests', 'issues'], 'created_at', 'bad_time', created_time, created_at NOTNULL),
        (['pull_requests', 'issues'], 'updated_at', 'bad_time', updated_time, updated_at NOTNULL),
        (['pull_requests', 'issues'], 'closed_at', 'bad_time', closed_time, closed_at NOTNULL),
        (['pull_requests'], 'merged_at', 'bad_time', merged_time, merged_at NOTNULL),
        (['pull_requests'], 'commits', 'bad_count', commits_digits, commits NOTNULL),
        (['issues'], 'comments', 'bad_count', comments_digits, comments NOTNULL)
    ]) AS field
    FROM current_records
)
SELECT entity, record_id, field.path AS field_path, repo_id, field.reason, field.value AS raw_value
FROM checks
WHERE list_contains(field.entities, entity) AND field.value IS NOT NULL AND NOT field.is_read
UNION ALL
SELECT entity, record_id,
       CASE WHEN payload IS NULL THEN 'data' WHEN entity = 'commits' THEN 'sha' ELSE 'number' END,
       repo_id, if(payload IS NULL, 'damaged', 'missing_key'), NULL
FROM current_records
WHERE entity != 'pull_request_details' AND if(entity = 'commits', sha, number) IS NULL
