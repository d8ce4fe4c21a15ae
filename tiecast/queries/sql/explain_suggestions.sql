WITH shared AS (
    SELECT p.other AS node, q.other AS candidate, p.node AS hub, degree
    FROM arcs p JOIN arcs q USING (node) JOIN degrees USING (node)
)
SELECT node, candidate, rank::INT AS rank, count(hub) AS common_neighbors,
       coalesce((list(hub ORDER BY degree, hub) FILTER (hub IS NOT NULL))[:3], []) AS via
FROM ranked_suggestions LEFT JOIN shared USING (node, candidate)
WHERE rank <= 3
GROUP BY ALL
