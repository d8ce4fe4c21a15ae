WITH split AS (
    SELECT *, [trim(field, E' \t\r') FOR field IN string_split(line, ',')] AS fields
    FROM interaction_lines
), headers AS (
    SELECT file_name, len(fields) AS width, [lower(field) FOR field IN fields] AS names,
           [list_position(names, wanted) FOR wanted IN
               ['a', 'b', 'x_a', 'x_b', 'c_ab', 'd_ab', 'c_ba', 'd_ba', 's_ab', 's_ba']] AS places
    FROM split
    WHERE line_no = 1
), judged AS (
    SELECT file_name, line_no, [fields[place] FOR place IN places] AS texts,
           CASE WHEN coalesce(list_count(places), 0) < 10 THEN 'bad_header'
                WHEN len(fields) <> width THEN 'bad_width'
                WHEN list_bool_and([regexp_full_match(t, '-?[0-9]{1,18}') FOR t IN texts[:4]])
                 AND list_bool_and(
                     [regexp_full_match(t, '-?[0-9]{1,18}(\.[0-9]+)?') FOR t IN texts[5:]]
                 ) THEN 'ok'
                ELSE 'bad_field' END AS status
    FROM split LEFT JOIN headers USING (file_name)
    WHERE line_no > 1 AND trim(line, E' \t\r') <> ''
)
SELECT file_name, line_no, status,
       v[1]::BIGINT AS a, v[2]::BIGINT AS b, v[3]::BIGINT AS x_a, v[4]::BIGINT AS x_b,
       v[5]::DOUBLE AS c_ab, v[6]::DOUBLE AS d_ab, v[7]::DOUBLE AS c_ba, v[8]::DOUBLE AS d_ba,
       v[9]::DOUBLE AS s_ab, v[10]::DOUBLE AS s_ba
FROM (SELECT *, if(status = 'ok', texts, NULL) AS v FROM judged)
