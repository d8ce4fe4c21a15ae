WITH entries AS (
    SELECT scorer, node, max(label) AS label,
           row_number() OVER (PARTITION BY scorer, node ORDER BY max(score) DESC, other) AS rank
    FROM (
        SELECT *, unnest([node_a, node_b]) AS node, unnest([node_b, node_a]) AS other
        FROM trials
        WHERE node_a <> node_b
    )
    GROUP BY scorer, node, other
), lists AS (
    SELECT scorer, count(*) AS p, count(*) FILTER (rank <= 5) AS h, min(rank) AS best,
           sum(if(rank <= 5, 1 / log2(rank + 1), 0)) AS gain
    FROM entries
    WHERE label = 1
    GROUP BY scorer, node
)
SELECT scorer, count(*) AS n_lists, avg(h / 5) AS precision_at_5, avg(h / p) AS recall_at_5,
       avg(1 / best) AS reciprocal_rank,
       avg(gain / list_sum([1 / log2(r + 2) FOR r IN range(least(p, 5))])) AS ndcg_at_5
FROM lists
GROUP BY scorer
