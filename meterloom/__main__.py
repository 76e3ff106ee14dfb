"""Entry point for ``python -m meterloom`` and ``spark-submit meterloom/__main__.py``."""

from meterloom.cli import main

main()
