"""Models trained on ingestion history to guide and monitor data collection."""
