SELECT node, count(*) AS n_candidates,
       node || ',' || string_agg(candidate::VARCHAR, ',' ORDER BY score DESC, candidate) AS line
FROM flat_scores
WHERE node BETWEEN 1 AND 20000000
GROUP BY node
