"""Readers and writers for raw exports, archives, Parquet tables and incremental batch tables."""
