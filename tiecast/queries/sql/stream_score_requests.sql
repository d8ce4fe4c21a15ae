WITH facts AS (
    SELECT request_id, p.degree AS p, q.degree AS q, coalesce(common_neighbors, 0) AS c,
           coalesce(adamic_adar, 0) AS score,
           CASE WHEN (r.node <> peer) IS NOT TRUE THEN 'invalid'
                WHEN p.degree IS NULL OR q.degree IS NULL THEN 'unknown'
                WHEN direct.node IS NOT NULL THEN 'linked'
                WHEN common_neighbors > 0 THEN 'candidate'
                ELSE 'far' END AS status,
           status NOT IN ('invalid', 'unknown') AS known
    FROM pair_requests r
    LEFT JOIN degrees p ON p.node = r.node
    LEFT JOIN degrees q ON q.node = peer
    LEFT JOIN arcs direct ON direct.node = r.node AND direct.other = peer
    LEFT JOIN close_pairs ON node_a = r.node AND node_b = peer
)
SELECT request_id, status, if(known, c, NULL) AS common_neighbors,
       if(known, score, NULL) AS adamic_adar, if(known, c / (p + q - c), NULL) AS jaccard,
       if(known, p * q, NULL) AS preferential_attachment
FROM facts
