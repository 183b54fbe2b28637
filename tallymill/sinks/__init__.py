"""Writers for datasets, JSON reports, database tables and incremental batch tables."""
