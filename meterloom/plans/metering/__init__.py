"""Hourly usage metering per device, pricing, and usage and cost reports."""
