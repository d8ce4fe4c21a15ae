SELECT unnest([node_a, node_b]) AS node, unnest([node_b, node_a]) AS other
FROM links
