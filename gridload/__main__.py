"""CLI entry point for ``python -m gridload`` and ``spark-submit``."""

from gridload.cli import main

main()
