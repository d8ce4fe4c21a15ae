WITH active AS (
    SELECT DISTINCT least(a, b) AS lo, greatest(a, b) AS hi,
           date_trunc('week', event_time AT TIME ZONE 'UTC')::DATE AS week_start
    FROM interaction_feed
    WHERE a <> b AND event_time IS NOT NULL
), weeks AS (
    SELECT week_start, count(*) AS n_active, count(*) FILTER (gap IS NULL) AS n_first,
           count(*) FILTER (gap = 7) AS n_kept, count(*) FILTER (gap > 7) AS n_returned
    FROM (
        SELECT *, week_start - lag(week_start) OVER (PARTITION BY lo, hi ORDER BY week_start) AS gap
        FROM active
    )
    GROUP BY week_start
)
SELECT this.*, coalesce(earlier.n_active, 0) - this.n_kept AS n_lost
FROM weeks this LEFT JOIN weeks earlier ON earlier.week_start = this.week_start - 7
