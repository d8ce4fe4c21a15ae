WITH judged AS (
    SELECT scorer, least(node_a, node_b) AS lo, greatest(node_a, node_b) AS hi,
           max(score) AS score, max(label) AS label
    FROM trials
    WHERE node_a <> node_b
    GROUP BY ALL
), shared AS (
    SELECT x.scorer AS scorer_x, y.scorer AS scorer_y, lo, hi, label, x.score AS sx, y.score AS sy
    FROM judged x JOIN judged y USING (lo, hi, label)
    WHERE x.scorer < y.scorer
), placed AS (
    SELECT p.scorer_x, p.scorer_y, p.lo, p.hi, p.label,
           avg((sign(p.sx - q.sx) + 1) / 2) AS px, avg((sign(p.sy - q.sy) + 1) / 2) AS py
    FROM shared p
    LEFT JOIN shared q ON (p.scorer_x, p.scorer_y, p.label) = (q.scorer_x, q.scorer_y, 1 - q.label)
    GROUP BY ALL
), figures AS (
    SELECT scorer_x, scorer_y,
           count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
           avg(px) FILTER (label = 1) AS x, avg(py) FILTER (label = 1) AS y,
           sqrt(var_samp(px - py) FILTER (label = 1) / positives
                + var_samp(px - py) FILTER (label = 0) / negatives) AS std_error
    FROM placed
    GROUP BY 1, 2
)
SELECT scorer_x, scorer_y, positives, negatives,
       if(std_error IS NULL, NULL, x) AS auc_x, if(std_error IS NULL, NULL, y) AS auc_y, std_error,
       if(abs(x - y) > 1.96 * std_error, if(x > y, scorer_x, scorer_y), NULL) AS winner
FROM figures
