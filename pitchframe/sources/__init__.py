"""Data sources and sinks: Parquet folders, CSV feeds and JDBC."""
