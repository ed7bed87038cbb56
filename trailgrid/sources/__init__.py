"""Readers and writers for Parquet tables, CSV files, commit logs and the tiled store."""
