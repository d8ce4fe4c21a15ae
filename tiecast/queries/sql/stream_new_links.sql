WITH contacts AS (
    SELECT least(a, b) AS node_a, greatest(a, b) AS node_b, min(event_time) AS first_event_time,
           count(DISTINCT record_id) AS n_records
    FROM interaction_feed
    WHERE a <> b AND event_time IS NOT NULL
    GROUP BY ALL
)
SELECT contacts.*, since IS NOT NULL AS answered, coalesce(common_neighbors, 0) AS common_neighbors
FROM contacts
ANTI JOIN links USING (node_a, node_b)
LEFT JOIN answered_pairs USING (node_a, node_b)
LEFT JOIN close_pairs USING (node_a, node_b)
