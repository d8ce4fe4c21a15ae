SELECT *, [trim(field, E' \t\r') FOR field IN string_split(line, ',')[:10]] AS v,
       coalesce(
           len(v) = 10 AND list_bool_and([regexp_full_match(t, '[+-]?[0-9]{1,18}') FOR t IN v]),
           false
       ) AS good
FROM edge_lines
