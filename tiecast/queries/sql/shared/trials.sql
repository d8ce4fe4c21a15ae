SELECT *
FROM trial_pairs
WHERE score BETWEEN 0 AND 1 AND isfinite(score) AND label IN (0, 1)
