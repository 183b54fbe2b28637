"""Batch jobs, organized by domain.

In each package, ``queries`` runs the jobs on a directory of the shop's Parquet tables, and ``sql``
defines equivalent DuckDB queries to validate the results independently.
"""
