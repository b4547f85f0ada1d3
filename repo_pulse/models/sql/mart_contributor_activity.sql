WITH work AS (
    SELECT *, entity = 'pull_requests' AND NOT is_draft AS is_pr
    FROM current_records WHERE NOT is_bot
)
SELECT author_id, person.author_login, first_contribution_at,
       avg(cycle_time_hours) FILTER (is_pr) AS avg_cycle_time_hours,
       count(number) FILTER (is_pr) AS total_prs,
       count(merged_at) FILTER (is_pr) AS merged_prs,
       merged_prs / nullif(total_prs, 0) AS merge_rate,
       count(number) FILTER (entity = 'issues') AS total_issues_opened
FROM dim_contributors AS person LEFT JOIN work USING (author_id)
WHERE person.is_active AND NOT person.is_bot
GROUP BY 1, 2, 3
