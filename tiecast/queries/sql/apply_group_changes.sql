SELECT node, coalesce(moved.group_id, base.group_id) AS group_id, base.group_id AS base_group_id,
       changed_at
FROM voted_groups base FULL JOIN last_moves moved USING (node)
WHERE changed_at IS NULL OR moved.group_id IS NOT NULL
