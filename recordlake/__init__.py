"""A customer data lake with Bronze, Silver and Gold layers on Apache Spark."""

__version__ = "0.1.0"
