SELECT DISTINCT least(a, b) AS node_a, greatest(a, b) AS node_b
FROM interactions
WHERE a <> b
