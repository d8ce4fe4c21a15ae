SELECT node
FROM last_moves
WHERE group_id IS NULL
