"""CLI entry point for ``python -m hopweave`` and ``spark-submit``."""

from hopweave.cli import main

if __name__ == "__main__":
    main()
