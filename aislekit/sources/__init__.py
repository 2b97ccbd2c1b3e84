"""Readers and writers: Parquet tables, typed CSV, XML files and file exports."""
