"""Readers for Parquet tables, CSV, JSON Lines, JSON array files and SQL databases."""
