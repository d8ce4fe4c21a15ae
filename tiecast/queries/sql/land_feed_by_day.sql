SELECT (event_time AT TIME ZONE 'UTC')::DATE AS event_date, count(*) AS n_records,
       count(*) FILTER (
           (logged_at AT TIME ZONE 'UTC')::DATE > (event_time AT TIME ZONE 'UTC')::DATE
       ) AS n_late,
       sum(trunc(c_ab)::BIGINT + trunc(c_ba)::BIGINT)::BIGINT AS messages,
       max(logged_at) AS last_logged_at
FROM valid_records
GROUP BY ALL
