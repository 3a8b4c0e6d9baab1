"""Readers and writers for Parquet tables, CSV directories, saved HTML files and SQL databases."""
