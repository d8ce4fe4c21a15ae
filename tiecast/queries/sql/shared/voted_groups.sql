-- On each side, a node's rarest and its commonest group gain their row counts.
WITH places AS (
    SELECT node, reported, count(*) AS n,
           row_number() OVER (PARTITION BY node, side ORDER BY n, reported) AS from_rarest,
           row_number() OVER (PARTITION BY node, side ORDER BY n DESC, reported) AS from_commonest
    FROM sendings
    GROUP BY node, side, reported
), gains AS (
    SELECT node, reported, sum(n * ((from_rarest = 1)::INT + (from_commonest = 1)::INT)) AS gain
    FROM places
    GROUP BY ALL
)
SELECT node, first(reported ORDER BY gain DESC, reported) AS group_id
FROM gains
GROUP BY node
