SELECT date_trunc('hour', event_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       least(x_a, x_b) AS group_lo, greatest(x_a, x_b) AS group_hi, count(*) AS n_records,
       sum(trunc(c_ab)::BIGINT + trunc(c_ba)::BIGINT)::BIGINT AS messages,
       sum(trunc(d_ab)::BIGINT + trunc(d_ba)::BIGINT)::BIGINT AS calls,
       sum(trunc(s_ab)::BIGINT + trunc(s_ba)::BIGINT)::BIGINT AS files
FROM valid_records
GROUP BY ALL
