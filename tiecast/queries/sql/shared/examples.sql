SELECT node_a, node_b, shard, p.group_id AS group_a, q.group_id AS group_b,
       (known.edge IS NOT NULL)::DOUBLE AS label,
       p.degree::DOUBLE AS degree_a,
       q.degree::DOUBLE AS degree_b,
       (p.degree * q.degree)::DOUBLE AS preferential_attachment,
       c.common_neighbors::DOUBLE AS common_neighbors,
       adamic_adar,
       coalesce(c.common_neighbors / nullif(p.degree + q.degree - c.common_neighbors, 0), 0)
           AS jaccard,
       adamic_adar * (1 // p.degree + 1 // q.degree) / 2 AS degree_weighted_adamic_adar,
       g.links::DOUBLE AS links,
       g.potential::DOUBLE AS potential,
       coalesce(g.links // nullif(g.potential - g.links, 0), 0)::DOUBLE AS group_link_odds,
       p.messages::DOUBLE AS total_messages_a, q.messages::DOUBLE AS total_messages_b,
       p.calls::DOUBLE AS total_calls_a, q.calls::DOUBLE AS total_calls_b,
       p.files::DOUBLE AS total_files_a, q.files::DOUBLE AS total_files_b
FROM list_pairs c
LEFT JOIN (SELECT DISTINCT node_a, node_b, true AS edge FROM oriented_edges) known
    USING (node_a, node_b)
JOIN profiles p ON p.node = node_a
JOIN profiles q ON q.node = node_b
JOIN group_pairs g
    ON group_lo = least(p.group_id, q.group_id) AND group_hi = greatest(p.group_id, q.group_id)
WHERE node_a < node_b
