SELECT node, voted.group_id,
       first(seen.group_id ORDER BY rows_as_a + rows_as_b DESC, seen.group_id) AS majority_group_id
FROM voted_groups voted JOIN memberships seen USING (node)
GROUP BY ALL
