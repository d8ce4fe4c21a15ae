SELECT node, suggestion.candidate AS candidate, suggestion.score AS score
FROM raw_scores
WHERE node IS NOT NULL AND suggestion.candidate IS NOT NULL
  AND (isfinite(suggestion.score) OR isinf(suggestion.score))
