"""Ingestion and table maintenance for the Bronze and Silver layers."""
