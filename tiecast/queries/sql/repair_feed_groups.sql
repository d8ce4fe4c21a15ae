WITH ends AS (
    SELECT DISTINCT record_id, event_time, unnest(['a', 'b']) AS side, unnest([a, b]) AS node,
           unnest([x_a, x_b]) AS reported
    FROM interaction_feed
    WHERE a IS NOT NULL AND b IS NOT NULL AND event_time IS NOT NULL
), repaired AS (
    SELECT record_id, side, ends.node,
           CASE WHEN changed_at IS NOT NULL THEN 'change'
                WHEN voted.group_id IS NOT NULL THEN 'vote'
                WHEN reported BETWEEN 0 AND 4 THEN 'record'
                ELSE 'none' END AS source,
           CASE source WHEN 'change' THEN moves.group_id WHEN 'vote' THEN voted.group_id
                WHEN 'record' THEN reported END AS repaired_group
    FROM ends
    ASOF LEFT JOIN moves ON moves.node = ends.node AND changed_at <= event_time
    LEFT JOIN voted_groups voted ON voted.node = ends.node
)
SELECT record_id, p.node AS a, q.node AS b, p.repaired_group AS group_a,
       q.repaired_group AS group_b, p.source AS source_a, q.source AS source_b
FROM repaired p JOIN repaired q USING (record_id)
WHERE p.side = 'a' AND q.side = 'b'
