"""CLI entry point for `python -m holdlog` and spark-submit."""

from holdlog.cli import main

if __name__ == "__main__":
    main()
