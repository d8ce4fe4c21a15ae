WITH lists AS (
    SELECT node, model_name, list(candidate ORDER BY round(score, 6) DESC, candidate)[:10] AS best
    FROM model_scores
    GROUP BY ALL
)
SELECT node, len(p.best) AS n_listed, len(list_intersect(p.best, q.best)) AS n_shared,
       p.best[1] AS first_current, q.best[1] AS first_challenger
FROM lists p JOIN lists q USING (node)
WHERE p.model_name = 'current' AND q.model_name = 'challenger'
