SELECT degree, n_nodes, (sum(n_nodes) OVER down)::BIGINT AS nodes_at_least, n_paths,
       sum(n_paths) OVER down / nullif(sum(n_paths) OVER (), 0) AS path_share_at_least
FROM (
    SELECT degree, count(*) AS n_nodes, n_nodes * degree * (degree - 1) // 2 AS n_paths
    FROM profiles
    GROUP BY degree
)
WINDOW down AS (ORDER BY degree DESC)
