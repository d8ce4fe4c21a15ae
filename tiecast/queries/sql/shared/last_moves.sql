SELECT *
FROM moves
QUALIFY row_number() OVER (PARTITION BY node ORDER BY changed_at DESC) = 1
