WITH relations (relation_name, row_count, author_count) AS (
    SELECT 'stg_commits', count(*), count(DISTINCT author_id) FROM stg_commits
    UNION ALL SELECT 'stg_pull_requests', count(*), count(DISTINCT author_id) FROM stg_pull_requests
    UNION ALL SELECT 'stg_issues', count(*), count(DISTINCT author_id) FROM stg_issues
    UNION ALL
    SELECT unnest(['int_pull_requests', 'fact_pull_requests']), count(*), count(DISTINCT author_id)
    FROM fact_pull_requests
    UNION ALL
    SELECT unnest(['int_issues', 'fact_issues']), count(*), count(DISTINCT author_id)
    FROM fact_issues
    UNION ALL SELECT 'dim_contributors', count(*), count(DISTINCT author_id) FROM dim_contributors
    UNION ALL SELECT 'fact_issues_monthly', count(*), NULL FROM fact_issues_monthly
    UNION ALL SELECT 'fact_pull_requests_monthly', count(*), NULL FROM fact_pull_requests_monthly
    UNION ALL
    SELECT 'mart_contributor_concentration', count(*), NULL FROM mart_contributor_concentration
    UNION ALL
    SELECT 'mart_contributor_activity', count(*), count(DISTINCT author_id)
    FROM mart_contributor_activity
)
SELECT relation_name,
       CASE relation_name[:3] WHEN 'stg' THEN 'staging' WHEN 'int' THEN 'intermediate' ELSE 'marts'
       END AS layer,
       if(layer = 'intermediate', 'view', 'table') AS kind, row_count, author_count
FROM relations
