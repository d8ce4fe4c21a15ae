SELECT node_a, node_b, common_neighbors,
       common_neighbors / (degree_a + degree_b - common_neighbors) AS jaccard
FROM close_pairs
WHERE node_a < node_b AND degree_a >= 3 AND degree_b >= 3 AND jaccard >= 0.5
