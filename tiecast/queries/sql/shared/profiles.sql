SELECT node, group_id, sum(messages)::BIGINT AS messages, sum(calls)::BIGINT AS calls,
       sum(files)::BIGINT AS files, count(*) AS degree
FROM sendings JOIN voted_groups USING (node)
GROUP BY ALL
