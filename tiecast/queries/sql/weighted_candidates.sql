WITH ties AS (
    SELECT least(node, other) AS node_a, greatest(node, other) AS node_b,
           sum(messages + calls + files) AS weight
    FROM sendings
    WHERE node <> other
    GROUP BY ALL
    HAVING weight > 0
), ends AS (
    SELECT *, sum(weight) OVER (PARTITION BY hub) AS strength
    FROM (
        SELECT unnest([node_a, node_b]) AS hub, unnest([node_b, node_a]) AS node, weight FROM ties
    )
), totals AS (
    SELECT p.node AS node_a, q.node AS node_b, count(*) AS common_neighbors,
           sum(p.weight + q.weight)::BIGINT AS weighted_common,
           sum((p.weight + q.weight) / ln(1 + p.strength)) AS weighted_adamic_adar,
           sum((p.weight + q.weight) / p.strength) AS weighted_allocation
    FROM ends p JOIN ends q ON p.hub = q.hub AND p.node < q.node
    GROUP BY ALL
)
SELECT * FROM totals ANTI JOIN ties USING (node_a, node_b)
