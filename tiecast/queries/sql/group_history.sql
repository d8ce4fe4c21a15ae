WITH turns AS (
    SELECT *
    FROM (FROM moves UNION ALL BY NAME FROM voted_groups)
    QUALIFY group_id IS DISTINCT FROM
        lag(group_id) OVER (PARTITION BY node ORDER BY changed_at NULLS FIRST)
), periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY node ORDER BY changed_at NULLS FIRST) AS valid_to
    FROM turns
)
SELECT node, row_number() OVER (PARTITION BY node ORDER BY changed_at NULLS FIRST)::INT AS period,
       group_id, changed_at AS valid_from, valid_to
FROM periods
WHERE group_id IS NOT NULL
