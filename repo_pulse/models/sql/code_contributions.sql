-- The current commits and pull requests, and whether their account is a human's.
SELECT *, author_id IS NOT NULL AND NOT bool_or(is_bot) OVER (PARTITION BY author_id) AS by_human
FROM current_records
WHERE entity IN ('commits', 'pull_requests')
