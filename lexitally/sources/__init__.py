"""Readers and writers for text directories, CSV files, Parquet tables, result files and persisted state."""
