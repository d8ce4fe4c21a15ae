WITH terms AS (
    SELECT node_a, node_b, slot,
           coalesce(weight * if(slot < 16, (value - center) / nullif(spread, 0), value), 0) AS term
    FROM slot_values
    LEFT JOIN (SELECT * FROM model_weights WHERE model_name = 'current') USING (slot)
    WHERE label = 0
)
SELECT node_a, node_b, 1 / (1 + exp(least(-sum(term), 709))) AS score,
       first(slot ORDER BY term DESC, slot) FILTER (slot < 16)::INT AS top_slot
FROM terms
GROUP BY node_a, node_b
