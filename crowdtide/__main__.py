"""CLI entry point for ``python -m crowdtide`` and ``spark-submit``."""

import sys

from crowdtide.cli import main

if __name__ == "__main__":
    sys.exit(main())
