-- Each relation with all the tested models that lie upstream of it.
WITH lineage (relation_name, upstream) AS (VALUES
    ('stg_commits', []),
    ('stg_pull_requests', []),
    ('stg_issues', []),
    ('int_issues', ['stg_issues']),
    ('fact_issues', ['stg_issues']),
    ('fact_issues_monthly', ['stg_issues']),
    ('int_pull_requests', ['stg_pull_requests']),
    ('fact_pull_requests', ['stg_pull_requests']),
    ('fact_pull_requests_monthly', ['stg_pull_requests']),
    ('dim_contributors', ['stg_commits', 'stg_pull_requests']),
    ('mart_contributor_concentration', ['stg_pull_requests', 'fact_pull_requests']),
    ('mart_contributor_activity', [
        'stg_commits', 'stg_pull_requests', 'stg_issues',
        'dim_contributors', 'fact_pull_requests', 'fact_issues'
    ])
),
failed AS (SELECT table_name FROM data_tests_report WHERE NOT passed),
judged AS (
    SELECT relation_name, row_count,
           EXISTS (SELECT * FROM failed WHERE list_contains(upstream, table_name)) AS is_skipped,
           (SELECT count(*) FROM failed WHERE table_name = relation_name) AS failures
    FROM lineage JOIN warehouse_build USING (relation_name)
)
SELECT relation_name,
       CASE WHEN is_skipped THEN 'skipped' WHEN failures > 0 THEN 'failed' ELSE 'passed' END
           AS status,
       if(is_skipped, NULL, failures) AS failed_tests, if(is_skipped, NULL, row_count) AS row_count
FROM judged
