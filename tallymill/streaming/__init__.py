"""Structured Streaming jobs that incrementally update stored results.

Late rows are never dropped, so the jobs do not use watermarks. Instead of keeping every day in a
state store, they aggregate each micro-batch and merge it into `tallymill.sinks.batches` tables,
which skip batches that are replayed after a restart.
"""
