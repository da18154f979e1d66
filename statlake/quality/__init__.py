"""Data quality checks for completeness, consistency and freshness, and related repairs."""
