SELECT row_number() OVER (ORDER BY score DESC, node, candidate) AS rank, node, candidate, score,
       ceil(100 * rank / count(*) OVER ())::INT AS top_percent
FROM flat_scores
