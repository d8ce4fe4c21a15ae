-- Walk back from each peer; the node that a walk came from is the first step toward the peer.
WITH RECURSIVE walks(node, peer, length, step) AS (
    SELECT DISTINCT peer, peer, 0, NULL::BIGINT FROM pair_requests
    UNION ALL
    SELECT other, peer, length + 1, min(node)
    FROM walks JOIN arcs USING (node)
    WHERE length < 4
    GROUP BY ALL
)
SELECT request_id, min(length) AS hops, first(step ORDER BY length) AS first_step
FROM pair_requests LEFT JOIN walks USING (node, peer)
GROUP BY request_id
