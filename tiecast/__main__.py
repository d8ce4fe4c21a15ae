"""CLI entry point for `python -m tiecast` and `spark-submit tiecast/__main__.py`."""

from tiecast.cli import main

if __name__ == "__main__":
    main()
