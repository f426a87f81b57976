"""CLI entry point: run ``python -m macrotide``, or pass this file to ``spark-submit``."""

import sys

from macrotide.cli import main

if __name__ == "__main__":
    sys.exit(main())
