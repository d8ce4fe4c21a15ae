WITH named AS (
    SELECT DISTINCT least(node, candidate) AS node_a, greatest(node, candidate) AS node_b,
           true AS suggested
    FROM flat_scores
), candidates AS (
    SELECT node_a, node_b, round(adamic_adar * 1e6)::BIGINT AS closeness,
           answered IS NOT NULL AS met, suggested
    FROM close_pairs
    LEFT JOIN answered_pairs USING (node_a, node_b)
    LEFT JOIN named USING (node_a, node_b)
    WHERE node_a < node_b AND NOT linked
), controls AS (
    SELECT closeness AS level, count(*) AS n, count(*) FILTER (met) AS n_met
    FROM candidates WHERE suggested IS NULL GROUP BY ALL
), nearest AS (
    SELECT * FROM (SELECT DISTINCT closeness FROM candidates WHERE suggested), controls
    QUALIFY rank() OVER (PARTITION BY closeness ORDER BY abs(level - closeness)) = 1
), matches AS (
    SELECT closeness, sum(n) AS n, sum(n_met) / sum(n) AS expected FROM nearest GROUP BY ALL
)
SELECT node_a, node_b, closeness, met, coalesce(n, 0)::BIGINT AS n_matches, expected,
       sum(met::INT) OVER () / nullif(sum(expected) OVER (), 0) AS lift
FROM candidates LEFT JOIN matches USING (closeness)
WHERE suggested
