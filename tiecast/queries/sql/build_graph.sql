SELECT *
FROM profiles
JOIN (SELECT node, list(other ORDER BY other) AS neighbors FROM sendings GROUP BY node) USING (node)
