SELECT common_neighbors, count(*) AS n_pairs, count(*) FILTER (linked) AS n_linked,
       count(answered) FILTER (NOT linked) AS n_new, n_linked / n_pairs AS linked_share,
       n_new / nullif(n_pairs - n_linked, 0) AS new_share
FROM close_pairs LEFT JOIN answered_pairs USING (node_a, node_b)
WHERE node_a < node_b
GROUP BY common_neighbors
