"""Incremental jobs that update stored tables by recomputing only what new data affects."""
