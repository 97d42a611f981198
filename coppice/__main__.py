"""CLI entry point for ``python -m coppice`` and ``spark-submit``."""

import sys

from coppice.cli import main

if __name__ == "__main__":
    sys.exit(main())
