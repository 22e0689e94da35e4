"""CLI entry point for ``python -m reelstock`` and ``spark-submit``."""

from reelstock.cli import main

if __name__ == "__main__":
    main()
