WITH named AS (
    SELECT *, list_distinct([
               nullif(lower(trim(name ->> '$', ' ')), '')
               FOR name IN json_extract(labels, '$[*].name')
               IF json_type(name) NOT IN ('OBJECT', 'ARRAY')
           ]) AS names
    FROM fact_issues
),
labelled AS (SELECT *, unnest(if(len(names) > 0, names, [NULL])) AS label FROM named),
happenings AS (
    SELECT label, created_at AS happened_at, true AS opens, NULL AS hours FROM labelled
    UNION ALL
    SELECT label, closed_at, false, resolution_time_hours FROM labelled
)
SELECT label, date_trunc('month', happened_at) AS month, count(*) FILTER (opens) AS opened_count,
       count(*) FILTER (NOT opens) AS closed_count,
       closed_count / nullif(opened_count, 0) AS closed_to_opened_ratio,
       avg(hours) AS avg_resolution_hours
FROM happenings
WHERE happened_at >= '2023-01-01' AND happened_at < '2026-03-01'
GROUP BY 1, 2
