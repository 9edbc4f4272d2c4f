"""Readers and writers: Parquet/CSV tables and saved HTML page snapshots."""
