-- One edge per valid row, smaller id first.
SELECT least(a, b) AS node_a, greatest(a, b) AS node_b,
       if(a <= b, x_a, x_b) AS group_a, if(a <= b, x_b, x_a) AS group_b,
       trunc(if(a <= b, c_ab, c_ba))::BIGINT AS messages_a,
       trunc(if(a <= b, c_ba, c_ab))::BIGINT AS messages_b,
       trunc(if(a <= b, d_ab, d_ba))::BIGINT AS calls_a,
       trunc(if(a <= b, d_ba, d_ab))::BIGINT AS calls_b,
       trunc(if(a <= b, s_ab, s_ba))::BIGINT AS files_a,
       trunc(if(a <= b, s_ba, s_ab))::BIGINT AS files_b
FROM valid_rows
