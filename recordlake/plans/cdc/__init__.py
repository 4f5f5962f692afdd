"""Change data capture (CDC) from the customer database, from ingestion to erasure."""
