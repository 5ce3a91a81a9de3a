"""Table sources and sinks: Parquet tables in a folder, delimited text, JSON, SQLite files."""
