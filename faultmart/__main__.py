"""CLI entry point for `python -m faultmart` and `spark-submit faultmart/__main__.py`."""

from faultmart.cli import main

if __name__ == "__main__":
    main()
