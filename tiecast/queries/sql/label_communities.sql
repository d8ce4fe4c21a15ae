WITH RECURSIVE labels(node, label, step) AS (
    SELECT node, node, 0 FROM degrees
    UNION ALL
    SELECT other, first(label ORDER BY votes DESC, label), step + 1
    FROM (
        SELECT other, label, step, count(*) AS votes
        FROM labels JOIN (FROM arcs UNION ALL SELECT node, node FROM degrees) USING (node)
        WHERE step < 10
        GROUP BY ALL
    )
    GROUP BY other, step
), final AS (
    SELECT node, label, count(*) OVER (PARTITION BY label) AS size FROM labels WHERE step = 10
)
SELECT own.node, own.label AS community, own.size AS community_size,
       count(*) FILTER (own.label = theirs.label) AS inside_links
FROM final own JOIN arcs USING (node) JOIN final theirs ON theirs.node = other
GROUP BY ALL
