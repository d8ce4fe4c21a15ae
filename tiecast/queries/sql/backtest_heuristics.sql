WITH names(heuristic) AS (
    VALUES ('common_neighbors'), ('jaccard'), ('preferential_attachment'), ('adamic_adar')
), scored AS (
    SELECT heuristic, node_a, node_b, answered,
           CASE heuristic
               WHEN 'common_neighbors' THEN common_neighbors
               WHEN 'jaccard' THEN common_neighbors / (degree_a + degree_b - common_neighbors)
               WHEN 'preferential_attachment' THEN degree_a * degree_b
               ELSE round(adamic_adar, 6) END AS score
    FROM close_pairs LEFT JOIN answered_pairs USING (node_a, node_b), names
    WHERE node_a < node_b AND NOT linked
), ranked AS (
    SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS midrank,
           row_number() OVER (PARTITION BY heuristic ORDER BY score DESC, node_a, node_b)
               <= count(answered) OVER (PARTITION BY heuristic) AS taken
    FROM scored
    WINDOW up AS (PARTITION BY heuristic ORDER BY score)
)
SELECT heuristic, count(score) AS n_pairs, count(answered) AS positives,
       (sum(midrank) FILTER (answered) - positives * (positives + 1) / 2)
           / nullif(positives * (n_pairs - positives), 0) AS auc,
       count(answered) FILTER (taken) AS hits
FROM names LEFT JOIN ranked USING (heuristic)
GROUP BY heuristic
