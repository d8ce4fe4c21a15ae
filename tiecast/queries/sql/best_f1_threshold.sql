SELECT scorer, score AS threshold, 2 * tp / (tp + fp + all_pos) AS f1, tp, fp, all_pos - tp AS fn
FROM curve_points
QUALIFY row_number() OVER (PARTITION BY scorer ORDER BY f1 DESC, score DESC) = 1
