-- Walks both parents' lines to their ends, commit by commit.
WITH RECURSIVE history AS MATERIALIZED (
    SELECT repo_id, record_id AS sha, first_parent, second_parent, is_merge_commit, authored_at
    FROM current_records
    WHERE entity = 'commits'
),
walks AS (
    SELECT repo_id, sha AS start, [sha] AS line, [authored_at] AS times, first_parent AS next
    FROM history
    WHERE sha IN (SELECT unnest([first_parent, second_parent]) FROM history WHERE is_merge_commit)
    UNION ALL
    SELECT repo_id, start, list_append(line, sha), list_append(times, authored_at), first_parent
    FROM walks JOIN history USING (repo_id)
    WHERE sha = next AND NOT list_contains(line, sha)
),
whole AS (
    SELECT repo_id, start, arg_max(line, len(line)) AS line, arg_max(times, len(line)) AS times
    FROM walks
    GROUP BY repo_id, start
),
measured AS (
    SELECT pr.record_id, pr.repo_id, pr.merged_at, merging.sha, merging.is_merge_commit,
           list_position([list_contains(trunk.line, own) FOR own IN tip.line], true) - 1 AS before,
           list_min(tip.times[:before]) AS first_authored_at
    FROM current_records AS pr
    LEFT JOIN history AS merging
        ON merging.repo_id = pr.repo_id AND merging.sha = pr.merge_commit_sha
    LEFT JOIN whole AS trunk ON trunk.repo_id = pr.repo_id AND trunk.start = merging.first_parent
    LEFT JOIN whole AS tip ON tip.repo_id = pr.repo_id AND tip.start = merging.second_parent
    WHERE pr.entity = 'pull_requests' AND pr.merged_at IS NOT NULL
)
SELECT record_id, repo_id,
       CASE WHEN sha IS NULL THEN 'unmatched'
            WHEN is_merge_commit IS NOT TRUE THEN 'single'
            WHEN before IS NULL THEN 'broken'
            ELSE 'branch' END AS status,
       before::BIGINT AS branch_commits,
       first_authored_at,
       (epoch_us(merged_at) - epoch_us(first_authored_at)) // 3600000000 AS lead_time_hours
FROM measured
