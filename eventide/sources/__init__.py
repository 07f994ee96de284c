"""Readers and writers: Parquet tables, raw record folders and streams."""
