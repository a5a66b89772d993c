"""Ingest raw XML exports into typed, dated Parquet snapshots."""
