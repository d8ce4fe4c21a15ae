SELECT scorer, bin, score AS threshold, tp, fp, tp / (tp + fp) AS precision,
       coalesce(tp / nullif(all_pos, 0), 0) AS recall,
       coalesce(fp / nullif(all_neg, 0), 0) AS false_positive_rate,
       2 * tp / (tp + fp + all_pos) AS f1
FROM curve_points
QUALIFY row_number() OVER (PARTITION BY scorer, bin ORDER BY score) = 1
