"""Readers and writers for Parquet tables, CSV exports and Feather files."""
