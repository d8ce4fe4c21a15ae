SELECT node, reported AS group_id, count(*) FILTER (side = 'a') AS rows_as_a,
       count(*) FILTER (side = 'b') AS rows_as_b, count(*) OVER (PARTITION BY node) AS n_groups
FROM sendings
GROUP BY node, reported
