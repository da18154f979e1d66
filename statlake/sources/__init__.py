"""Data sources and sinks: Parquet tables, landing files and relational databases."""
