"""Readers and writers for Parquet tables, published snapshots, JSON, JDBC and remote feeds."""
