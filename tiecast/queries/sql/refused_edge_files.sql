SELECT file_name, min(line_no) FILTER (NOT good) AS line_no,
       first(line ORDER BY good, line_no) AS line,
       count(*) AS n_lines, count(*) FILTER (NOT good) AS n_bad
FROM checked_edge_lines
GROUP BY file_name
HAVING n_bad > 0
