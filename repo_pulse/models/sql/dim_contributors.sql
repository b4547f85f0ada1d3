SELECT author_id,
       last(author_login ORDER BY active_at NULLS FIRST, author_login NULLS FIRST) AS author_login,
       bool_or(is_bot) AS is_bot,
       min(active_at) AS first_contribution_at,
       max(active_at) AS last_contribution_at,
       last_contribution_at >= '2025-12-15' AS is_active
FROM code_contributions
WHERE author_id IS NOT NULL
GROUP BY author_id
