"""CLI entry point script for spark-submit, which cannot run a package."""

import sys

from cashtally.cli import main

if __name__ == "__main__":
    sys.exit(main())
