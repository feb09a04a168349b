"""Entry point for ``python -m weatherloom`` and ``spark-submit``."""

import sys

from weatherloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
