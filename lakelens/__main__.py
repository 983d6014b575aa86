"""Entry point for `python -m lakelens` and `spark-submit`."""

from lakelens.cli import main

if __name__ == "__main__":
    main()
