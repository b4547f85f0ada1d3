SELECT pr.record_id, pr.repo_id, pr.number AS pr_number, pr.cycle_time_hours,
       details.additions, details.deletions, details.changed_files, details.commits AS commit_count,
       details.additions + details.deletions AS lines_changed,
       CASE WHEN details.payload IS NULL THEN 'missing'
            WHEN details.updated_at < pr.updated_at THEN 'stale'
            ELSE 'fresh' END AS details_status
FROM current_records AS pr
LEFT JOIN current_records AS details
    ON details.entity = 'pull_request_details' AND details.record_id = pr.record_id
WHERE pr.entity = 'pull_requests'
