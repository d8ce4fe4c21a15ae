SELECT node_a AS node, node_b AS candidate,
       row_number() OVER (PARTITION BY node_a ORDER BY round(adamic_adar, 6) DESC, node_b)::INT
           AS rank,
       round(adamic_adar, 6) AS score, common_neighbors
FROM close_pairs
WHERE NOT linked
QUALIFY rank <= 10
