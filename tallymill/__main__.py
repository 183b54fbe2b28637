"""Entry point for ``python -m tallymill`` and ``spark-submit``."""

from tallymill.cli import main

main()
