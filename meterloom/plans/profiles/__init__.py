"""Data profiling for the feed: column statistics, sketches and an audit sample."""
