WITH binned AS (
    SELECT *, max(tp) OVER run - sum(pos) OVER run / 2 AS beaten_in_bins
    FROM curve_points
    WINDOW run AS (PARTITION BY scorer, bin)
)
SELECT scorer, all_pos AS positives, all_neg AS negatives,
       sum(neg * (tp - pos / 2)) / nullif(all_pos * all_neg, 0) AS auc,
       sum(neg * beaten_in_bins) / nullif(all_pos * all_neg, 0) AS binned_auc,
       if(all_pos * all_neg > 0, sum(pos * tp / (tp + fp)) / all_pos, NULL) AS average_precision
FROM binned
GROUP BY scorer, all_pos, all_neg
