"""CLI entry point for ``python -m staymetrics`` and spark-submit."""

import sys

from staymetrics.cli import main

if __name__ == "__main__":
    sys.exit(main())
