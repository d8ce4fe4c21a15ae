WITH contacts AS (
    SELECT DISTINCT node, other FROM sendings WHERE node <> other
), members AS (
    SELECT node, group_id, count(other) AS degree
    FROM voted_groups LEFT JOIN contacts USING (node)
    GROUP BY ALL
), second_hand AS (
    SELECT p.other AS node, q.other AS other
    FROM contacts p JOIN contacts q ON p.node = q.node AND p.other <> q.other
    EXCEPT
    SELECT * FROM contacts
)
SELECT cold.node, offer.node AS candidate,
       row_number() OVER (PARTITION BY cold.node ORDER BY offer.degree DESC, offer.node)::INT
           AS rank,
       group_id, offer.degree AS candidate_degree
FROM (SELECT * FROM members ANTI JOIN second_hand USING (node)) cold
JOIN members offer USING (group_id)
ANTI JOIN contacts known ON known.node = cold.node AND known.other = offer.node
WHERE offer.node <> cold.node
QUALIFY rank <= 5
