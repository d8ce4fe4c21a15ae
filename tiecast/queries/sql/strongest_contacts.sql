WITH sent AS (
    SELECT node, other, sum(messages + calls + files)::BIGINT AS n
    FROM feed_sendings
    WHERE node <> other
    GROUP BY ALL
)
SELECT p.node, p.other AS contact,
       row_number() OVER (PARTITION BY p.node ORDER BY p.n + q.n DESC, p.other)::INT AS rank,
       p.n AS sent, q.n AS received,
       (p.n + q.n) / nullif(sum(p.n + q.n) OVER (PARTITION BY p.node), 0) AS share
FROM sent p JOIN sent q ON p.node = q.other AND p.other = q.node
QUALIFY rank <= 5
