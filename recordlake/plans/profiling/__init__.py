"""Data profiling and cleansing."""
