"""Entry point for ``python -m spikewatch`` and for spark-submit."""

import sys

from spikewatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
