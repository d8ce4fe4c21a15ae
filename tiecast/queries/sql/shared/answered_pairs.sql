-- Pairs that wrote to each other within one feed record, and when they first did.
SELECT least(a, b) AS node_a, greatest(a, b) AS node_b, min(event_time) AS since, true AS answered
FROM interaction_feed
WHERE a <> b AND c_ab >= 1 AND c_ba >= 1 AND (isfinite(c_ab + c_ba) OR isinf(c_ab + c_ba))
GROUP BY 1, 2
