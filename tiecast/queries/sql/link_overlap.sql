SELECT node_a, node_b, c AS common_neighbors,
       c / nullif(p.degree + q.degree - 2 - c, 0) AS overlap, c = 0 AS local_bridge
FROM (
    SELECT node_a, node_b, coalesce(common_neighbors, 0) AS c
    FROM links LEFT JOIN close_pairs USING (node_a, node_b)
)
JOIN degrees p ON p.node = node_a
JOIN degrees q ON q.node = node_b
