"""Data quality checks: pre-load profiling of the raw exports and post-load validation of the warehouse."""
