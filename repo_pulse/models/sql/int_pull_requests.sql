SELECT *, merged_at IS NOT NULL AS is_merged,
       date_sub('hour', created_at, merged_at) AS cycle_time_hours
FROM stg_pull_requests
