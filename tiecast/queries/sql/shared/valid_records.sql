-- Valid feed records, each once.
SELECT DISTINCT *
FROM interaction_feed
WHERE a IS NOT NULL AND b IS NOT NULL AND event_time IS NOT NULL
  AND x_a BETWEEN 0 AND 4 AND x_b BETWEEN 0 AND 4
  AND COLUMNS('^[cds]_') >= 0 AND COLUMNS('^[cds]_') < 2147483648 AND isfinite(COLUMNS('^[cds]_'))
