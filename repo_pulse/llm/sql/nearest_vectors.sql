-- Scores every query against every other vector.
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
asked AS (SELECT DISTINCT vec_id AS query_id, vector AS query FROM vectors WHERE vec_id % 50 = 0),
scored AS (
    SELECT query_id, vec_id,
           coalesce(list_sum([term[1] * term[2] FOR term IN list_zip(query, vector)]), 0) AS score
    FROM asked JOIN vectors ON vec_id != query_id
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score::BIGINT AS score
FROM scored
QUALIFY rank <= 5
