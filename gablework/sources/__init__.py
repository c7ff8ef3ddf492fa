"""Data sources and sinks: Parquet stores, scratch tables, text files and databases."""
