SELECT * FROM oriented_edges
