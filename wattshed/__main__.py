"""Entry point for `python -m wattshed` and `spark-submit`."""

from wattshed.cli import main

if __name__ == "__main__":
    main()
