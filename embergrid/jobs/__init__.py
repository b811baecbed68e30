"""Batch jobs that read and write files or persisted tables and are safe to rerun."""
