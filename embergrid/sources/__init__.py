"""Readers and writers: text files, Parquet tables, snapshots and shared scratch space."""
