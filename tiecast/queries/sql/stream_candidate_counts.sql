WITH ends AS (
    SELECT unnest([node_a, node_b]) AS hub, unnest([node_b, node_a]) AS node, since
    FROM answered_pairs
    WHERE since IS NOT NULL
)
SELECT p.node AS node_a, q.node AS node_b, count(*) AS common_neighbors,
       min(greatest(p.since, q.since)) AS candidate_since
FROM ends p JOIN ends q ON p.hub = q.hub AND p.node < q.node
GROUP BY ALL
