SELECT node_a, node_b, common_neighbors, degree_a * degree_b AS preferential_attachment,
       adamic_adar, resource_allocation,
       common_neighbors / (degree_a + degree_b - common_neighbors) AS jaccard,
       common_neighbors / sqrt(degree_a * degree_b) AS cosine,
       adamic_adar * (1 / degree_a + 1 / degree_b) / 2 AS degree_weighted_adamic_adar, linked
FROM close_pairs
WHERE node_a < node_b
