-- Spells out every window of 13 words. Ids are taken to be unique.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM texts
),
spelled AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
judged AS (
    SELECT *, place + 13 <= n_words AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats
    FROM spelled
),
marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
