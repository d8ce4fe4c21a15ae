SELECT * FROM list_pairs
