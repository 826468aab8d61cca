"""CLI entry point for ``python -m jamflow`` and ``spark-submit jamflow/__main__.py``."""

from jamflow.cli import main

if __name__ == "__main__":
    main()
