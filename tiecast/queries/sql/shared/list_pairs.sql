-- Every two positions of a sorted neighbour list in which repeats are kept.
WITH entries AS (
    SELECT node, other, count(*) OVER (PARTITION BY node) AS length,
           row_number() OVER (PARTITION BY node ORDER BY other) AS place
    FROM sendings
)
SELECT p.other AS node_a, q.other AS node_b, count(*) AS common_neighbors,
       sum(1 / ln(p.length)) AS adamic_adar, ((p.other % 100 + 100) % 100)::INT AS shard
FROM entries p JOIN entries q ON p.node = q.node AND p.place < q.place
GROUP BY p.other, q.other
