"""Readers and writers: Parquet tables, headed CSV, JSON lines and documents."""
