SELECT *, messages / nullif(sum(messages) OVER (PARTITION BY from_group), 0) AS message_share
FROM (
    SELECT coalesce(p.group_id, -1) AS from_group, coalesce(q.group_id, -1) AS to_group,
           sum(messages)::BIGINT AS messages, sum(calls)::BIGINT AS calls,
           sum(files)::BIGINT AS files,
           count(DISTINCT s.node) FILTER (s.messages + s.calls + s.files > 0) AS n_senders
    FROM feed_sendings s
    LEFT JOIN voted_groups p ON p.node = s.node
    LEFT JOIN voted_groups q ON q.node = s.other
    GROUP BY ALL
)
