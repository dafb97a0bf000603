"""Readers and writers: Parquet tables, edge-list text and versioned output folders."""
