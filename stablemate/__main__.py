"""CLI entry point for ``python -m stablemate`` and ``spark-submit``."""

import sys

from stablemate.cli import main

if __name__ == "__main__":
    sys.exit(main())
