SELECT p.node AS node_a, q.node AS node_b, p.rank::INT AS rank_a, q.rank::INT AS rank_b,
       p.score AS score_a, q.score AS score_b
FROM ranked_suggestions p
JOIN ranked_suggestions q ON p.candidate = q.node AND q.candidate = p.node
WHERE p.node < q.node AND p.rank <= 3 AND q.rank <= 3
