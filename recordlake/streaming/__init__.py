"""Structured Streaming versions of the data lake jobs.

Each function starts a query and returns it. All writes are idempotent, so a query that is stopped or
fails at any point resumes from its checkpoint without data loss or duplicates.
"""
