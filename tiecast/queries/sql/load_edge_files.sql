SELECT file_name, line_no, v[1]::BIGINT AS node_a, v[2]::BIGINT AS node_b,
       v[3]::BIGINT AS group_a, v[4]::BIGINT AS group_b,
       v[5]::BIGINT AS messages_a, v[6]::BIGINT AS messages_b,
       v[7]::BIGINT AS calls_a, v[8]::BIGINT AS calls_b,
       v[9]::BIGINT AS files_a, v[10]::BIGINT AS files_b
FROM (SELECT * FROM checked_edge_lines QUALIFY bool_and(good) OVER (PARTITION BY file_name))
