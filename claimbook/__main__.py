"""Entry point for ``python -m claimbook`` and for spark-submit."""

import sys

from claimbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
