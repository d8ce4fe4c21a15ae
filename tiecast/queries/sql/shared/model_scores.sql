-- Every stored model's score of the unlinked pairs, scaled over those pairs, for both ends.
WITH moments AS (
    SELECT slot, avg(value) AS mean, if(min(value) < max(value), stddev_samp(value), NULL) AS std
    FROM slot_values
    WHERE label = 0
    GROUP BY slot
), margins AS (
    SELECT model_name, node_a, node_b,
           sum(weight * if(slot < 16, coalesce((value - mean) / std, 0), value)) AS z
    FROM slot_values JOIN moments USING (slot) JOIN model_weights USING (slot)
    WHERE label = 0
    GROUP BY ALL
)
SELECT model_name, unnest([node_a, node_b]) AS node, unnest([node_b, node_a]) AS candidate,
       1 / (1 + exp(-z)) AS score
FROM margins
