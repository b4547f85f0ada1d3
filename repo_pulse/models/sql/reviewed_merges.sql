-- The merged pull requests that are neither drafts nor written by bots.
SELECT *, date_trunc('month', merged_at) AS month, date_trunc('quarter', merged_at) AS quarter
FROM current_records
WHERE entity = 'pull_requests' AND merged_at IS NOT NULL AND NOT is_draft AND NOT is_bot
