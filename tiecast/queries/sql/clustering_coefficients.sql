SELECT node, degree, (coalesce(sum(common_neighbors), 0) // 2)::BIGINT AS triangles,
       if(degree > 1, triangles / (degree * (degree - 1) / 2), 0) AS clustering
FROM degrees LEFT JOIN close_pairs ON node_a = node AND linked
GROUP BY node, degree
