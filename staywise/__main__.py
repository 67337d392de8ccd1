"""CLI entry point for ``python -m staywise`` and ``spark-submit``."""

from staywise.cli import main

if __name__ == "__main__":
    main()
