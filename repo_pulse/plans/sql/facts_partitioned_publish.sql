SELECT 'fact_' || entity AS table_name,
       date_trunc('month', if(entity = 'issues', created_at, merged_at)) AS partition_month,
       count(*) AS row_count, count(DISTINCT author_id) AS author_count,
       sum(if(entity = 'issues', resolution_time_hours, cycle_time_hours))::BIGINT AS total_hours
FROM current_records
WHERE entity IN ('pull_requests', 'issues')
GROUP BY ALL
