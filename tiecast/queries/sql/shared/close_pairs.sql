-- Ordered pairs of different nodes of the simple graph that have a common neighbour.
WITH totals AS (
    SELECT p.other AS node_a, q.other AS node_b, count(*) AS common_neighbors,
           sum(1 / ln(degree)) AS adamic_adar, sum(1 / degree) AS resource_allocation
    FROM arcs p JOIN arcs q USING (node) JOIN degrees USING (node)
    WHERE p.other <> q.other
    GROUP BY ALL
)
SELECT totals.*, p.degree AS degree_a, q.degree AS degree_b, direct.node IS NOT NULL AS linked
FROM totals
JOIN degrees p ON p.node = node_a
JOIN degrees q ON q.node = node_b
LEFT JOIN arcs direct ON direct.node = node_a AND direct.other = node_b
