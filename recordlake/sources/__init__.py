"""I/O for source CSV files, catalog tables, reports and scratch space."""
