SELECT scorer, least(floor(10 * score), 9)::INT AS band, count(*) AS n_rows,
       sum(label)::BIGINT AS positives, avg(score) AS mean_score, avg(label) AS positive_rate,
       avg((score - label) ** 2) AS brier,
       avg(-ln(greatest(if(label = 1, score, 1 - score), 1e-15))) AS log_loss
FROM trials
GROUP BY ALL
