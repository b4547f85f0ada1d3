SELECT repo_id, date_trunc('month', authored_at) AS month, count(*) AS commit_count,
       count(*) FILTER (is_merge_commit) AS merge_commits,
       count(*) FILTER (NOT is_bot) AS human_commits, count(*) FILTER (is_bot) AS bot_commits,
       count(*) - count(is_bot) AS unknown_commits,
       count(DISTINCT author_id) FILTER (NOT is_bot) AS human_authors,
       bot_commits / commit_count AS bot_share
FROM stg_commits
WHERE authored_at >= '2023-01-01' AND authored_at < '2026-03-01'
GROUP BY 1, 2
