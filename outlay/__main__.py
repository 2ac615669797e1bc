"""CLI entry point for ``python -m outlay`` and ``spark-submit``."""

import sys

from outlay.cli import main

if __name__ == "__main__":
    sys.exit(main())
