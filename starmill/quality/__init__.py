"""Data quality checks and load dry runs for extracts."""
