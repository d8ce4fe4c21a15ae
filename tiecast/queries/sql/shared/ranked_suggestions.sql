SELECT node, candidate,
       row_number() OVER (PARTITION BY node ORDER BY max(score) DESC, candidate) AS rank,
       max(score) AS score
FROM flat_scores
WHERE node <> candidate
GROUP BY node, candidate
