SELECT node_a, node_b, count(*) AS n_rows, sum(COLUMNS('^(messages|calls|files)_'))::BIGINT
FROM oriented_edges
WHERE node_a < node_b
GROUP BY node_a, node_b
