WITH RECURSIVE matched AS (
    SELECT node_a, node_b
    FROM close_pairs
    WHERE NOT linked AND common_neighbors >= 3 AND 3 * common_neighbors >= degree_a + degree_b
), reached AS (
    SELECT node, node AS account FROM degrees
    UNION
    SELECT node, node_b FROM reached JOIN matched ON account = node_a
), persons AS (
    SELECT node, min(account) AS person, count(*) AS n_accounts FROM reached GROUP BY node
), person_degrees AS (
    SELECT p.person, count(DISTINCT nullif(q.person, p.person)) AS person_degree
    FROM arcs JOIN persons p USING (node) JOIN persons q ON q.node = other
    GROUP BY ALL
)
SELECT node, person, n_accounts, person_degree
FROM persons JOIN person_degrees USING (person)
