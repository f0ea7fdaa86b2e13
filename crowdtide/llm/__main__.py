"""CLI entry point for the corpus jobs: ``python -m crowdtide.llm <job> <data folder> [options]``."""

import sys

from crowdtide.cli import main
from crowdtide.llm import jobs

if __name__ == "__main__":
    sys.exit(main(modules=[jobs]))
