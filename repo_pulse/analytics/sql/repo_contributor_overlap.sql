WITH people AS (
    SELECT *, count(*) OVER (PARTITION BY repo_id) AS size
    FROM (SELECT DISTINCT repo_id, author_id FROM code_contributions WHERE by_human)
)
SELECT a.repo_id AS repo_a, b.repo_id AS repo_b, count(*) AS shared_people, a.size AS people_a,
       b.size AS people_b, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM people AS a JOIN people AS b ON a.author_id = b.author_id AND a.repo_id < b.repo_id
GROUP BY a.repo_id, b.repo_id, a.size, b.size
HAVING count(*) >= 2
