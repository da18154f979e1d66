"""Curated analytics tables derived from the stored data."""
