SELECT node, sum(messages)::BIGINT AS messages, sum(calls)::BIGINT AS calls,
       sum(files)::BIGINT AS files, count(DISTINCT other) FILTER (other <> node) AS n_contacts,
       max(event_time) AS last_event_time
FROM feed_sendings
GROUP BY node
