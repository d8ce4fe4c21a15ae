SELECT node, count(*) AS degree
FROM arcs
GROUP BY node
