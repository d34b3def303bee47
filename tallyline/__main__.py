"""CLI entry point, run with ``python -m tallyline`` or passed as the script to ``spark-submit``."""

import sys

from tallyline.cli import main

if __name__ == "__main__":
    sys.exit(main())
