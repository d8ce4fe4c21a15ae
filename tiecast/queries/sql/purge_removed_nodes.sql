SELECT node, count(*) FILTER (NOT stays) AS n_deleted,
       sum(if(stays, messages, 0))::BIGINT AS messages, sum(if(stays, calls, 0))::BIGINT AS calls,
       sum(if(stays, files, 0))::BIGINT AS files, count(*) FILTER (stays) AS degree,
       coalesce(list(other ORDER BY other) FILTER (stays), []) AS neighbors
FROM (SELECT *, other NOT IN (FROM leavers) AS stays FROM sendings ANTI JOIN leavers USING (node))
GROUP BY node
HAVING n_deleted > 0
