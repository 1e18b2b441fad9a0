"""CLI entry point for ``python -m keelson`` and ``spark-submit``."""

from keelson.cli import main

main()
