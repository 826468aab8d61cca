"""Readers for snapshot files, CSV files and Parquet tables."""
