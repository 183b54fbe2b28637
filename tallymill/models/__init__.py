"""Statistical models that build on the reports. Each is fitted on all rows using aggregations."""
