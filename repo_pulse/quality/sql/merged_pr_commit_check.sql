SELECT pr.repo_id, count(*) AS merged_prs,
       count(*) - count(merge_commit_sha) AS without_sha,
       count(merge_commit_sha) - count(loaded.record_id) AS commit_missing,
       count(*) FILTER (is_merge_commit) AS as_merge_commit,
       count(loaded.record_id) - as_merge_commit AS as_other_commit,
       count(loaded.record_id) / count(*) AS match_rate
FROM stg_pull_requests AS pr
LEFT JOIN stg_commits AS loaded
    ON loaded.repo_id = pr.repo_id AND loaded.record_id = merge_commit_sha
WHERE merged_at IS NOT NULL
GROUP BY pr.repo_id
