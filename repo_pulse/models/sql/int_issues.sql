SELECT *, closed_at IS NOT NULL AS is_closed,
       date_sub('hour', created_at, closed_at) AS resolution_time_hours
FROM stg_issues
