SELECT s.node, theirs.group_id AS candidate_group, own.group_id AS node_group,
       first(candidate ORDER BY rank) AS candidate, max(score) AS score, count(*) AS n_candidates
FROM ranked_suggestions s
JOIN voted_groups own ON own.node = s.node
JOIN voted_groups theirs ON theirs.node = s.candidate
WHERE own.group_id <> theirs.group_id
GROUP BY ALL
