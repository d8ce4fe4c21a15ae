WITH names AS (
    SELECT * FROM numeric_slots UNION ALL SELECT 16, 'label'
), cells AS (
    SELECT node_a, node_b, slot, value FROM slot_values WHERE slot < 16
    UNION ALL
    SELECT node_a, node_b, 16, label FROM examples
), found AS (
    SELECT p.slot AS x, q.slot AS y, corr(p.value, q.value) AS correlation
    FROM cells p JOIN cells q ON p.node_a = q.node_a AND p.node_b = q.node_b AND p.slot < q.slot
    GROUP BY ALL
    HAVING min(p.value) < max(p.value) AND min(q.value) < max(q.value)
)
SELECT p.feature AS feature_x, q.feature AS feature_y, correlation
FROM names p
JOIN names q ON p.slot < q.slot
LEFT JOIN found ON x = p.slot AND y = q.slot
