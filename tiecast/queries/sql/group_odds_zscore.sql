SELECT *, CASE WHEN odds IS NULL THEN NULL
               WHEN min(odds) OVER () = max(odds) OVER () THEN 0
               ELSE (odds - avg(odds) OVER ()) / stddev_pop(odds) OVER () END AS z
FROM (
    SELECT group_lo, group_hi, links, potential, links / nullif(potential - links, 0) AS odds
    FROM group_pairs
)
