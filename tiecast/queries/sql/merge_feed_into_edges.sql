SELECT least(node, other) AS node_a, greatest(node, other) AS node_b,
       sum(messages) FILTER (node < other)::BIGINT AS messages_a,
       sum(messages) FILTER (node > other)::BIGINT AS messages_b,
       sum(calls) FILTER (node < other)::BIGINT AS calls_a,
       sum(calls) FILTER (node > other)::BIGINT AS calls_b,
       sum(files) FILTER (node < other)::BIGINT AS files_a,
       sum(files) FILTER (node > other)::BIGINT AS files_b,
       max(event_time) AS last_event_time,
       CASE count(event_time) WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted'
            ELSE 'updated' END AS status
FROM (FROM sendings UNION ALL BY NAME FROM feed_sendings)
WHERE node <> other
GROUP BY 1, 2
