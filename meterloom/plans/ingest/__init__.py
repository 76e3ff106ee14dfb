"""Ingestion of uploads into curated readings: validation, deduplication, flattening and audits."""
