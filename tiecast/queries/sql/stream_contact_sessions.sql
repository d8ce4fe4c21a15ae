WITH gaps AS (
    SELECT *, least(a, b) AS node_a, greatest(a, b) AS node_b,
           event_time - lag(event_time) OVER (PARTITION BY node_a, node_b ORDER BY event_time)
               AS gap
    FROM valid_records
    WHERE a <> b
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTES)
                  OVER (PARTITION BY node_a, node_b ORDER BY event_time) AS session
    FROM gaps
)
SELECT node_a, node_b, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS n_records, sum(trunc(c_ab)::BIGINT + trunc(c_ba)::BIGINT)::BIGINT AS messages,
       count(DISTINCT a) = 2 AS both_began
FROM numbered
GROUP BY node_a, node_b, session
