"""Table sources and sinks: declared-schema readers for Parquet, CSV and file streams."""
