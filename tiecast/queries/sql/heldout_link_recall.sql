WITH marked AS (
    SELECT *, (node::HUGEINT + other) % 10 = 0 AS hidden FROM arcs
), visible AS (
    SELECT node, other, count(*) OVER (PARTITION BY node) AS degree FROM marked WHERE NOT hidden
), scored AS (
    SELECT p.other AS node, q.other AS other, round(sum(1 / ln(p.degree)), 6) AS score
    FROM visible p JOIN visible q ON p.node = q.node AND p.other <> q.other
    GROUP BY p.other, q.other
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY node ORDER BY score DESC, other) AS rank
    FROM scored ANTI JOIN visible USING (node, other)
)
SELECT node, count(*) AS n_hidden, count(rank) AS n_reachable,
       count(*) FILTER (rank <= 10) AS n_hits
FROM marked LEFT JOIN ranked USING (node, other)
WHERE hidden
GROUP BY node
