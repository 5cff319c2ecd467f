"""Entry point for `python -m pantrylake` and for spark-submit."""

import sys

from pantrylake.cli import main

if __name__ == "__main__":
    sys.exit(main())
