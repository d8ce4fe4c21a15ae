WITH RECURSIVE walks(node, peer, length, n) AS (
    SELECT DISTINCT node, node, 0, 1::BIGINT FROM pair_requests
    UNION ALL
    SELECT walks.node, other, length + 1, sum(n)::BIGINT
    FROM walks JOIN arcs ON arcs.node = peer
    WHERE length < 3
    GROUP BY ALL
)
SELECT request_id,
       if(node <> peer, coalesce(max(n) FILTER (length = 1), 0), NULL) AS walks_1,
       if(node <> peer, coalesce(max(n) FILTER (length = 2), 0), NULL) AS walks_2,
       if(node <> peer, coalesce(max(n) FILTER (length = 3), 0), NULL) AS walks_3,
       (0.05 * walks_1 + 0.0025 * walks_2 + 0.000125 * walks_3)::DOUBLE AS katz
FROM pair_requests LEFT JOIN walks USING (node, peer)
GROUP BY request_id, node, peer
