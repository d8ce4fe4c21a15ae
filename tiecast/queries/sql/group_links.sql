SELECT * FROM group_pairs
