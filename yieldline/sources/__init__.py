"""Readers and writers for CSV input files, Parquet tables and intermediate results."""
