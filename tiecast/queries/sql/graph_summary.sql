SELECT (SELECT count(*) FROM interactions) AS n_rows,
       (SELECT count(*) FROM valid_rows) AS n_valid,
       count(DISTINCT node) AS n_nodes,
       count(DISTINCT (node, reported)) FILTER (side = 'a') AS memberships_a,
       count(DISTINCT (node, reported)) FILTER (side = 'b') AS memberships_b,
       count(DISTINCT (node, reported)) AS memberships,
       (SELECT count(DISTINCT node) FROM memberships WHERE n_groups > 1) AS n_conflicted
FROM sendings
