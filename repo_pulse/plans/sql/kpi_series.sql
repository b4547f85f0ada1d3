-- The three KPI series as one table.
SELECT 'issue_resolution' AS kpi, month AS period, opened_count AS volume,
       closed_count AS second_count, closed_to_opened_ratio AS kpi_value,
       ratio_mom_change AS kpi_change
FROM fact_issues_monthly
UNION ALL
SELECT 'cycle_time', month, total_merged_prs, NULL, avg_cycle_time_hours, cycle_time_mom_change
FROM fact_pull_requests_monthly
UNION ALL
SELECT 'concentration', quarter, total_quarter_prs, total_contributors, contributors_for_80pct, NULL
FROM mart_contributor_concentration
