SELECT * FROM settled_edges
