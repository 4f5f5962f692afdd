"""Batch jobs for the data lake, with one package per subject area.

In each package, ``queries`` runs the jobs on a directory of Parquet tables and ``sql`` provides
the equivalent reference SQL that the tests compare against.
"""
