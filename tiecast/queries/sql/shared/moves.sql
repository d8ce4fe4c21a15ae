-- The usable change that counts for each node and time; the group is null for a removal.
SELECT node, changed_at, if(removed, NULL, group_id) AS group_id
FROM group_changes
WHERE removed OR group_id BETWEEN 0 AND 4
QUALIFY row_number() OVER (PARTITION BY node, changed_at ORDER BY change_id DESC) = 1
