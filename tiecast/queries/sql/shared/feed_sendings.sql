-- Each valid record as seen from both sides, with counters cut toward zero.
SELECT a AS node, b AS other, 'a' AS side, x_a AS reported, event_time,
       trunc(c_ab)::BIGINT AS messages, trunc(d_ab)::BIGINT AS calls, trunc(s_ab)::BIGINT AS files
FROM valid_records
UNION ALL
SELECT b, a, 'b', x_b, event_time, trunc(c_ba)::BIGINT, trunc(d_ba)::BIGINT, trunc(s_ba)::BIGINT
FROM valid_records
