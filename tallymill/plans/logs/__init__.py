"""API log jobs: ``timestamp``, ``endpoint``, ``method``, ``status``, ``response_time_ms``."""
