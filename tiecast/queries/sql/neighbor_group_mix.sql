SELECT c.node, own.group_id,
       count(*) FILTER (theirs.group_id = 0) AS contacts_0,
       count(*) FILTER (theirs.group_id = 1) AS contacts_1,
       count(*) FILTER (theirs.group_id = 2) AS contacts_2,
       count(*) FILTER (theirs.group_id = 3) AS contacts_3,
       count(*) FILTER (theirs.group_id = 4) AS contacts_4,
       avg((theirs.group_id = own.group_id)::INT) AS own_share,
       list_position(
           [contacts_0, contacts_1, contacts_2, contacts_3, contacts_4],
           greatest(contacts_0, contacts_1, contacts_2, contacts_3, contacts_4)
       )::BIGINT - 1 AS top_group
FROM (SELECT DISTINCT node, other FROM sendings WHERE node <> other) c
JOIN voted_groups own ON own.node = c.node
JOIN voted_groups theirs ON theirs.node = c.other
GROUP BY c.node, own.group_id
