SELECT e.* REPLACE (p.group_id AS group_a, q.group_id AS group_b)
FROM oriented_edges e
JOIN voted_groups p ON p.node = node_a
JOIN voted_groups q ON q.node = node_b
