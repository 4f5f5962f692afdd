"""Gold-layer tables and views for downstream consumers."""
