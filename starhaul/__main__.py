"""CLI entry point for ``python -m starhaul`` and ``spark-submit``."""

import sys

from starhaul.cli import main

if __name__ == "__main__":
    sys.exit(main())
