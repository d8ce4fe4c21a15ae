SELECT node, list(candidate ORDER BY score DESC, candidate) AS candidates
FROM flat_scores
GROUP BY node
