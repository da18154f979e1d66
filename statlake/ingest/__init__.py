"""Ingestion of raw API responses into tables."""
