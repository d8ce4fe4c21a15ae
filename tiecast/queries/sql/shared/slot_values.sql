-- One row per example and model slot, unscaled.
SELECT node_a, node_b, shard, label, slot, feature, value
FROM (
    UNPIVOT (FROM examples) ON COLUMNS(* EXCLUDE (node_a, node_b, shard, group_a, group_b, label))
    INTO NAME feature VALUE value
) JOIN numeric_slots USING (feature)
UNION ALL
SELECT node_a, node_b, shard, label, 16 + g::INT, 'group_a_' || g, (group_a = g)::DOUBLE
FROM examples, range(5) codes(g)
UNION ALL
SELECT node_a, node_b, shard, label, 21 + g::INT, 'group_b_' || g, (group_b = g)::DOUBLE
FROM examples, range(5) codes(g)
