SELECT record_id, repo_id, sha AS commit_sha, authored_at, author_login, author_id,
       is_merge_commit, is_bot
FROM current_records
WHERE entity = 'commits'
