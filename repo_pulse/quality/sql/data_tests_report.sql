WITH declared (table_name, column_names, test_names) AS (VALUES
    ('raw_commits', ['record_id', 'data', 'loaded_at', 'batch_id'], ['not_null']),
    ('raw_pull_requests', ['record_id', 'data', 'loaded_at', 'batch_id'], ['not_null']),
    ('raw_issues', ['record_id', 'data', 'loaded_at', 'batch_id'], ['not_null']),
    ('stg_commits', ['commit_sha'], ['not_null', 'unique']),
    ('stg_pull_requests', ['pr_number'], ['not_null', 'unique']),
    ('stg_issues', ['issue_number'], ['not_null', 'unique']),
    ('dim_contributors', ['author_id'], ['not_null', 'unique']),
    ('dim_contributors', ['author_login'], ['not_null']),
    ('dim_contributors', ['first_contribution_at', 'last_contribution_at'], ['not_null']),
    ('fact_pull_requests', ['pr_number'], ['not_null', 'unique']),
    ('fact_issues', ['issue_number'], ['not_null', 'unique']),
    ('fact_issues_monthly', ['month'], ['not_null', 'unique']),
    ('fact_pull_requests_monthly', ['month'], ['not_null', 'unique']),
    ('mart_contributor_concentration', ['quarter'], ['not_null', 'unique']),
    ('mart_contributor_activity', ['author_id'], ['not_null', 'unique'])
),
tests AS (
    SELECT table_name, column_name, unnest(test_names) AS test_name
    FROM (SELECT *, unnest(column_names) AS column_name FROM declared)
),
counted AS (SELECT *, count(*) AS copies FROM tested_values GROUP BY ALL)
SELECT table_name, column_name, test_name,
       CASE test_name
           WHEN 'not_null' THEN coalesce(sum(copies) FILTER (value IS NULL), 0)::BIGINT
           ELSE count(value) FILTER (copies > 1)
       END AS failures,
       failures = 0 AS passed
FROM tests LEFT JOIN counted USING (table_name, column_name)
GROUP BY 1, 2, 3
