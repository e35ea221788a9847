"""CLI entry point for `python -m marketbars` and spark-submit."""

from marketbars.cli import main

if __name__ == "__main__":
    main()
