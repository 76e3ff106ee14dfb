"""Sinks for Parquet tables, small control files, scratch data and versioned stores."""
