"""Entry point for ``python -m adloom`` and for ``spark-submit``."""

import sys

from adloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
