"""CLI entry point. Run with ``python -m postflow`` or pass this file to ``spark-submit``."""

from postflow.cli import main

if __name__ == "__main__":
    main()
