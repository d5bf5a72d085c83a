"""Readers and writers for Parquet tables, landing folders, databases and HTML."""
