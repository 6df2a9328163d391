"""Entry point for ``python -m tillworks`` and ``spark-submit``."""

from tillworks.cli import main

main()
