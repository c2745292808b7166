"""Data sources and sinks: Parquet folders, CSV files, catalog tables and keyed tables."""
