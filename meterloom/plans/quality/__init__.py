"""The four data quality rules, and the summaries and reports built on them."""
