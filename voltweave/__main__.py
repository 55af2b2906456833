"""CLI entry point for ``python -m voltweave`` and ``spark-submit``."""

from voltweave.cli import main

if __name__ == "__main__":
    main()
