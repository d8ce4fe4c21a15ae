SELECT * FROM top_tens
