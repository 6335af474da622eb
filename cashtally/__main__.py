"""Entry point for `python -m cashtally`."""

import sys

from cashtally.cli import main

if __name__ == "__main__":
    sys.exit(main())
