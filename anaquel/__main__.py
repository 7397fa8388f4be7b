"""CLI entry point for ``python -m anaquel`` and ``spark-submit anaquel/__main__.py``."""

import sys

from anaquel.cli import main

if __name__ == "__main__":
    sys.exit(main())
