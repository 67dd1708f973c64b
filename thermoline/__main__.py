"""CLI entry point for `python -m thermoline` and spark-submit."""

import sys

from thermoline.cli import main

if __name__ == "__main__":
    sys.exit(main())
