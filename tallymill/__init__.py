"""Spark jobs that clean, join, reconcile and report on a shop's sales, orders and API logs."""

__version__ = "0.1.0"
