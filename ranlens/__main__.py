"""CLI entry point for ``python -m ranlens`` and ``spark-submit``."""

from ranlens.cli import main

main()
