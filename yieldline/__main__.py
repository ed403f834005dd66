"""Command-line entry point. Can also be run with ``spark-submit``."""

import sys

from yieldline.cli import main

if __name__ == "__main__":
    sys.exit(main())
