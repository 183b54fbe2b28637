"""Reusable, table-agnostic DataFrame operators for building jobs."""
