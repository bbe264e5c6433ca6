"""Scans and sinks: Parquet tables, JSON signal lines, CSV read tables and saved models."""
