"""Readers and writers: Parquet tables, CSV, registry XML dumps and JSON."""
