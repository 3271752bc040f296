"""Readers and writers for web sources, archives, CSV and Parquet files, results and the catalog."""
