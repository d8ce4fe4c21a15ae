WITH traffic AS (
    SELECT a, b, c_ab, c_ba, '-infinity'::TIMESTAMPTZ AS happened FROM valid_rows
    UNION ALL
    SELECT a, b, c_ab, c_ba, event_time FROM valid_records
), sent AS (
    SELECT unnest([a, b]) AS node, unnest([b, a]) AS other,
           trunc(unnest([c_ab, c_ba]))::BIGINT AS messages, happened,
           c_ab >= 1 AND c_ba >= 1 AS answered
    FROM traffic
    WHERE a <> b
), dated AS (
    SELECT node, other, min(happened) AS since, bool_or(answered) AS answered
    FROM sent
    GROUP BY ALL
), contacts AS (
    SELECT node AS node_a, other AS node_b, since AS began, answered
    FROM dated
    WHERE node < other AND isfinite(since)
), hubs AS (
    SELECT node_a, node_b,
           (SELECT count(*) FROM dated h WHERE h.node = p.other AND h.since < began) AS degree
    FROM contacts
    JOIN dated p ON p.node = node_a AND p.since < began
    JOIN dated q ON q.node = node_b AND q.other = p.other AND q.since < began
)
SELECT node_a, node_b, began AS first_event_time,
       (SELECT count(*) FROM dated WHERE node = node_a AND since < began) AS degree_a,
       (SELECT count(*) FROM dated WHERE node = node_b AND since < began) AS degree_b,
       (SELECT coalesce(sum(messages), 0)::BIGINT FROM sent WHERE node = node_a AND happened < began)
           AS total_messages_a,
       (SELECT coalesce(sum(messages), 0)::BIGINT FROM sent WHERE node = node_b AND happened < began)
           AS total_messages_b,
       coalesce(n, 0) AS common_neighbors, coalesce(total, 0) AS adamic_adar, answered
FROM contacts
LEFT JOIN (
    SELECT node_a, node_b, count(*) AS n, sum(1 / ln(degree)) AS total FROM hubs GROUP BY ALL
) USING (node_a, node_b)
