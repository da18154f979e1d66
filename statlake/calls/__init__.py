"""Validation, failure tracking, and quality and cost metrics for statistics API calls."""
