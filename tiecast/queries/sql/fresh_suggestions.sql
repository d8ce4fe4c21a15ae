WITH met AS (
    SELECT unnest([a, b]) AS node, unnest([b, a]) AS candidate
    FROM (SELECT a, b FROM interactions UNION SELECT a, b FROM interaction_feed)
)
SELECT node, candidate,
       row_number() OVER (PARTITION BY node ORDER BY score DESC, candidate)::INT AS rank, score
FROM (SELECT * EXCLUDE (rank) FROM ranked_suggestions) ANTI JOIN met USING (node, candidate)
WHERE node NOT IN (FROM leavers) AND candidate NOT IN (FROM leavers)
QUALIFY rank <= 10
