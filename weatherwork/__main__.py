"""Entry point for `python -m weatherwork` and for spark-submit."""

from weatherwork.cli import main

if __name__ == "__main__":
    main()
