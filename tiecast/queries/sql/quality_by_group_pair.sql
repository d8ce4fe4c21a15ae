WITH grouped AS (
    SELECT scorer, score, label,
           least(coalesce(p.group_id, -1), coalesce(q.group_id, -1)) AS group_lo,
           greatest(coalesce(p.group_id, -1), coalesce(q.group_id, -1)) AS group_hi
    FROM trials
    LEFT JOIN voted_groups p ON p.node = node_a
    LEFT JOIN voted_groups q ON q.node = node_b
), ranked AS (
    SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS midrank
    FROM grouped
    WINDOW up AS (PARTITION BY scorer, group_lo, group_hi ORDER BY score)
)
SELECT scorer, group_lo, group_hi, count(*) AS n_rows, sum(label)::BIGINT AS positives,
       avg(score) AS mean_score,
       (sum(midrank * label) - positives * (positives + 1) / 2)
           / nullif(positives * (n_rows - positives), 0) AS auc
FROM ranked
GROUP BY scorer, group_lo, group_hi
