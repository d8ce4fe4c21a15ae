WITH new_arcs AS (
    SELECT unnest([node_a, node_b]) AS node, unnest([node_b, node_a]) AS candidate
    FROM (SELECT * FROM links UNION SELECT node_a, node_b FROM answered_pairs)
    WHERE node_a NOT IN (FROM leavers) AND node_b NOT IN (FROM leavers)
), new_scores AS (
    SELECT p.candidate AS node, q.candidate, round(sum(1 / ln(degree)), 6) AS score
    FROM new_arcs p
    JOIN new_arcs q USING (node)
    JOIN (SELECT node, count(*) AS degree FROM new_arcs GROUP BY node) USING (node)
    WHERE p.candidate <> q.candidate
    GROUP BY 1, 2
), new_lists AS (
    SELECT node, candidate,
           row_number() OVER (PARTITION BY node ORDER BY score DESC, candidate)::INT AS new_rank
    FROM new_scores ANTI JOIN new_arcs USING (node, candidate)
    QUALIFY new_rank <= 10
)
SELECT node, candidate, rank AS old_rank, new_rank,
       CASE WHEN rank IS NULL THEN 'added'
            WHEN new_rank IS NOT NULL THEN 'moved'
            WHEN node IN (FROM leavers) OR candidate IN (FROM leavers) THEN 'left'
            WHEN linked THEN 'linked'
            ELSE 'dropped' END AS change
FROM top_tens
FULL JOIN new_lists USING (node, candidate)
LEFT JOIN (SELECT *, true AS linked FROM new_arcs) USING (node, candidate)
WHERE rank IS DISTINCT FROM new_rank
