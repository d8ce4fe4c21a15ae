SELECT *, sum(times_listed) OVER (ORDER BY times_listed DESC)
              / nullif(sum(times_listed) OVER (), 0) AS top_share
FROM (
    SELECT degrees.node, degree, count(rank) AS times_listed,
           count(*) FILTER (rank = 1) AS times_first
    FROM degrees LEFT JOIN top_tens ON candidate = degrees.node
    GROUP BY ALL
)
