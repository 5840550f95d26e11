"""Readers and writers: Parquet tables, text files, CSV files and databases."""
