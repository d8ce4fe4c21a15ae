SELECT node, candidate, rank, score, count(DISTINCT record_id) AS n_records,
       min(event_time) AS first_event_time
FROM ranked_suggestions JOIN interaction_feed ON a = node AND b = candidate
WHERE event_time IS NOT NULL
GROUP BY ALL
