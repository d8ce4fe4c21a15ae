WITH training AS (
    SELECT slot, avg(value) AS train_mean,
           stddev_samp(value) * (min(value) < max(value))::INT AS train_std
    FROM slot_values
    WHERE shard IN (66, 67)
    GROUP BY slot
), scoring AS (
    SELECT slot, avg(value) AS score_mean,
           stddev_samp(value) * (min(value) < max(value))::INT AS score_std
    FROM slot_values
    WHERE label = 0
    GROUP BY slot
)
SELECT *, (score_mean - train_mean) / nullif(train_std, 0) AS shift
FROM numeric_slots LEFT JOIN training USING (slot) LEFT JOIN scoring USING (slot)
