"""Readers and writers: Parquet tables, dated snapshots, CSV logs and the warehouse layout."""
