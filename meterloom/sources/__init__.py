"""Readers for NDJSON uploads, CSV dimensions and Parquet tables."""
