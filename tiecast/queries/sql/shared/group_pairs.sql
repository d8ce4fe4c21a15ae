WITH sizes AS (
    SELECT g, (SELECT count(*) FROM voted_groups WHERE group_id = g) AS n
    FROM range(5) codes(g)
), counts AS (
    SELECT least(group_a, group_b) AS lo, greatest(group_a, group_b) AS hi, count(*) AS n
    FROM settled_edges
    GROUP BY ALL
)
SELECT p.g AS group_lo, q.g AS group_hi, p.n AS size_lo, q.n AS size_hi,
       coalesce(counts.n, 0) AS links,
       if(p.g = q.g, p.n * (p.n - 1) // 2, p.n * q.n) AS potential
FROM sizes p
JOIN sizes q ON p.g <= q.g
LEFT JOIN counts ON lo = p.g AND hi = q.g
