"""Batch jobs that read their input, apply the plans and overwrite their output."""
