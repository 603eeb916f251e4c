"""CLI entry point. Run with ``python -m starwright``, or pass this file to spark-submit."""

import sys

from starwright.cli.commands import main

if __name__ == "__main__":
    sys.exit(main())
