"""CLI entry point for the corpus jobs: ``python -m tallyline.llm <job> --inputs <folder> [options]``."""

import sys

from tallyline.cli import main
from tallyline.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
